-- Room charges per bed type and month of departure.
WITH a AS (SELECT DISTINCT * FROM admissions), r AS (SELECT room_id, bed_id,
             count(DISTINCT daily_rate) + max(CASE WHEN daily_rate IS NULL THEN 1 ELSE 0 END) AS n,
             min(daily_rate) AS v
      FROM beds GROUP BY room_id, bed_id), room AS (SELECT a.admission_id, CAST(trunc((epoch_us(a.left_at) - epoch_us(a.admitted_at)) / 86400000000.0) AS BIGINT) AS days, r.v AS daily_rate,
             round(CAST(trunc((epoch_us(a.left_at) - epoch_us(a.admitted_at)) / 86400000000.0) AS BIGINT) * r.v, 2) AS amt
      FROM a JOIN r ON a.room_id = r.room_id AND a.bed_id = r.bed_id
      WHERE a.left_at IS NOT NULL AND r.n = 1),
bt AS (SELECT room_id, bed_id, min(bed_type) AS bed_type FROM beds GROUP BY ALL)
SELECT bt.bed_type, CAST(date_trunc('month', a.left_at) AS DATE) AS month, count(*) AS stays,
       CAST(sum(CASE WHEN room.amt >= 0 AND room.amt < 1 THEN room.daily_rate ELSE room.amt END) AS DECIMAL(18,2))
         AS revenue
FROM room JOIN a ON a.admission_id = room.admission_id
LEFT JOIN bt ON a.room_id = bt.room_id AND a.bed_id = bt.bed_id
GROUP BY ALL
