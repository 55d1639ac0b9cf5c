-- Discharges per reason, and those followed by another stay of the patient within 720 hours.
WITH a AS (SELECT DISTINCT * FROM admissions WHERE patient_id IS NOT NULL),
d AS (SELECT reason, EXISTS (FROM a b WHERE b.patient_id = a.patient_id AND b.admission_id <> a.admission_id
                               AND b.admitted_at > a.discharged_at
                               AND b.admitted_at <= a.discharged_at + INTERVAL 720 HOURS) AS back
      FROM a WHERE discharged_at IS NOT NULL)
SELECT reason, count(*) AS discharges, count(*) FILTER (WHERE back) AS readmitted,
       count(*) FILTER (WHERE back) / count(*) AS rate
FROM d GROUP BY reason
