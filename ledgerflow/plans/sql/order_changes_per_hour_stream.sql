-- Distinct changes and summed after-totals per event-time hour and operation.
SELECT date_trunc('hour', changed_at) AS hour, op, count(*) AS changes,
       CAST(sum("after".total) AS DECIMAL(18,2)) AS total_after
FROM (SELECT DISTINCT * FROM order_changes) GROUP BY ALL
