-- Order audit log: one row per distinct INSERT or UPDATE change, numbered in seq order.
SELECT row_number() OVER (ORDER BY seq) AS log_id, seq, order_id, op, changed_at AS logged_at, "before".ordered_at AS ordered_at_before, "after".ordered_at AS ordered_at_after, "before".total AS total_before, "after".total AS total_after, "before".discount AS discount_before, "after".discount AS discount_after, "before".freight AS freight_before, "after".freight AS freight_after, "before".address AS address_before, "after".address AS address_after, "before".status AS status_before, "after".status AS status_after
FROM (SELECT DISTINCT * FROM order_changes) WHERE op IN ('INSERT', 'UPDATE')
