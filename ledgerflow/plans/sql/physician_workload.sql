-- Stays started per responsible doctor and month, with open stays and whether the doctor is known.
SELECT a.doctor_id, CAST(date_trunc('month', a.admitted_at) AS DATE) AS month, count(*) AS stays,
       count(*) FILTER (WHERE a.discharged_at IS NULL) AS open_stays,
       bool_or(p.doctor_id IS NOT NULL) AS known
FROM (SELECT DISTINCT * FROM admissions) a LEFT JOIN physicians p ON a.doctor_id = p.doctor_id
GROUP BY ALL
