-- Whole days in the period for every distinct patient, 0 without stays.
WITH a AS (SELECT DISTINCT * FROM admissions),
d AS (SELECT patient_id, sum(CAST(trunc((epoch_us(discharged_at) - epoch_us(admitted_at)) / 86400000000.0) AS BIGINT)) AS days FROM a WHERE admitted_at >= TIMESTAMP '2023-01-01 00:00:00' AND discharged_at <= TIMESTAMP '2024-12-31 00:00:00' GROUP BY patient_id)
SELECT p.patient_id, CAST(coalesce(d.days, 0) AS BIGINT) AS days
FROM (SELECT DISTINCT patient_id FROM a WHERE patient_id IS NOT NULL) p LEFT JOIN d ON d.patient_id = p.patient_id
