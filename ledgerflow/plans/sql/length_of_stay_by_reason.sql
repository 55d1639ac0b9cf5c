-- Closed stays and average whole-day length per stored reason.
WITH d AS (SELECT reason, CAST(trunc((epoch_us(discharged_at) - epoch_us(admitted_at)) / 86400000000.0) AS BIGINT) AS days FROM (SELECT DISTINCT * FROM admissions) WHERE discharged_at IS NOT NULL)
SELECT reason, count(*) AS stays, CAST(sum(days) AS BIGINT) AS total_days,
       CAST(sum(days) AS DOUBLE) / count(*) AS avg_days
FROM d GROUP BY reason
