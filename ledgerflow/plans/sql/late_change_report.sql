-- Changes whose event time is earlier than that of a change with a smaller seq.
SELECT 'order_changes' AS feed, seq, changed_at,
       CAST((epoch_us(prev) - epoch_us(changed_at)) // 1000000 AS BIGINT) AS lateness_seconds
FROM (SELECT seq, changed_at,
             max(changed_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM (SELECT DISTINCT seq, changed_at FROM order_changes))
WHERE prev > changed_at
UNION ALL
SELECT 'administration_changes' AS feed, seq, changed_at,
       CAST((epoch_us(prev) - epoch_us(changed_at)) // 1000000 AS BIGINT) AS lateness_seconds
FROM (SELECT seq, changed_at,
             max(changed_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM (SELECT DISTINCT seq, changed_at FROM administration_changes))
WHERE prev > changed_at
