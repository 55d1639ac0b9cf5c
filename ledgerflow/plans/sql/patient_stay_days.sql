-- Whole days per patient over stays wholly inside 2023-01-01 .. 2024-12-31.
SELECT patient_id, CAST(sum(CAST(trunc((epoch_us(discharged_at) - epoch_us(admitted_at)) / 86400000000.0) AS BIGINT)) AS BIGINT) AS days
FROM (SELECT DISTINCT * FROM admissions)
WHERE patient_id IS NOT NULL AND discharged_at IS NOT NULL AND admitted_at >= TIMESTAMP '2023-01-01 00:00:00' AND discharged_at <= TIMESTAMP '2024-12-31 00:00:00'
GROUP BY patient_id
