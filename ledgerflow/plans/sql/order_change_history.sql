-- Per order: changes of each kind, no-op updates, first and last change, last operation.
SELECT order_id,
       count(*) FILTER (WHERE op = 'INSERT') AS inserts,
       count(*) FILTER (WHERE op = 'UPDATE') AS updates,
       count(*) FILTER (WHERE op = 'DELETE') AS deletes,
       count(*) FILTER (WHERE op = 'UPDATE' AND "before" IS NOT DISTINCT FROM "after") AS noop_updates,
       min(changed_at) AS first_change, max(changed_at) AS last_change,
       arg_max(op, seq) AS last_op
FROM (SELECT DISTINCT * FROM order_changes)
GROUP BY order_id
