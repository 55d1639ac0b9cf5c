-- Room charge of every departed stay with a single bed rate; an amount in [0, 1) becomes one daily rate.
WITH a AS (SELECT DISTINCT * FROM admissions), r AS (SELECT room_id, bed_id,
             count(DISTINCT daily_rate) + max(CASE WHEN daily_rate IS NULL THEN 1 ELSE 0 END) AS n,
             min(daily_rate) AS v
      FROM beds GROUP BY room_id, bed_id), room AS (SELECT a.admission_id, CAST(trunc((epoch_us(a.left_at) - epoch_us(a.admitted_at)) / 86400000000.0) AS BIGINT) AS days, r.v AS daily_rate,
             round(CAST(trunc((epoch_us(a.left_at) - epoch_us(a.admitted_at)) / 86400000000.0) AS BIGINT) * r.v, 2) AS amt
      FROM a JOIN r ON a.room_id = r.room_id AND a.bed_id = r.bed_id
      WHERE a.left_at IS NOT NULL AND r.n = 1)
SELECT admission_id, days, daily_rate,
       CAST(CASE WHEN amt >= 0 AND amt < 1 THEN daily_rate ELSE amt END AS DECIMAL(18,2)) AS room_charge
FROM room
