-- Beds occupied and stays present at each midnight of 2020 .. 2024, per bed type.
WITH a AS (SELECT DISTINCT * FROM admissions),
bt AS (SELECT room_id, bed_id, min(bed_type) AS bed_type FROM beds GROUP BY ALL),
days AS (SELECT CAST(d AS DATE) AS day, d AS t
         FROM range(TIMESTAMP '2020-01-01 00:00:00', TIMESTAMP '2025-01-01 00:00:00', INTERVAL 1 DAY) r(d))
SELECT days.day, bt.bed_type, count(DISTINCT (a.room_id, a.bed_id)) AS occupied_beds, count(*) AS stays
FROM days JOIN a ON a.admitted_at <= days.t AND (a.left_at IS NULL OR a.left_at > days.t)
LEFT JOIN bt ON a.room_id = bt.room_id AND a.bed_id = bt.bed_id
GROUP BY days.day, bt.bed_type
