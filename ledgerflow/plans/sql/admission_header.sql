-- Statement header of each stay whose responsible doctor is a known physician.
WITH a AS (SELECT DISTINCT * FROM admissions)
SELECT a.admission_id, a.patient_name, a.reason, p.doctor_name, a.admitted_at, a.left_at
FROM a JOIN physicians p ON a.doctor_id = p.doctor_id
