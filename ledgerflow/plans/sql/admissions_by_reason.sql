-- Stays per stored reason lying wholly inside 2023-01-01 .. 2024-12-31.
SELECT reason, count(*) AS admission_count FROM (SELECT DISTINCT * FROM admissions)
WHERE admitted_at >= TIMESTAMP '2023-01-01 00:00:00' AND discharged_at <= TIMESTAMP '2024-12-31 00:00:00' GROUP BY reason
