-- Each stay's bed daily rate, labelled found, missing or ambiguous.
WITH a AS (SELECT DISTINCT * FROM admissions), r AS (SELECT room_id, bed_id,
             count(DISTINCT daily_rate) + max(CASE WHEN daily_rate IS NULL THEN 1 ELSE 0 END) AS n,
             min(daily_rate) AS v
      FROM beds GROUP BY room_id, bed_id)
SELECT a.admission_id,
       CASE WHEN r.n IS NULL THEN 'missing' WHEN r.n = 1 THEN 'found' ELSE 'ambiguous' END AS lookup,
       CASE WHEN r.n = 1 THEN r.v END AS daily_rate
FROM a LEFT JOIN r ON a.room_id = r.room_id AND a.bed_id = r.bed_id
