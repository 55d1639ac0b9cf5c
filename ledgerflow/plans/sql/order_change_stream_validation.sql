-- Discount-cap and seller-region verdicts of each distinct order change.
WITH c AS (SELECT DISTINCT * FROM order_changes),
v AS (SELECT c.seq, c.order_id, c.op,
             CAST(CASE WHEN c.op = 'INSERT' AND c."after".discount > c."after".total * 0.2 THEN -20051 END AS INTEGER)
               AS discount_code,
             CAST(CASE WHEN c.op IN ('INSERT', 'UPDATE') THEN
                    CASE WHEN s.employee_id IS NULL OR cu.customer_id IS NULL THEN 100
                         WHEN s.region_id <> cu.region_id THEN -20100 END END AS INTEGER) AS region_code
      FROM c LEFT JOIN staff s ON c."after".seller_id = s.employee_id
             LEFT JOIN customer_accounts cu ON c."after".customer_id = cu.customer_id)
SELECT *, discount_code IS NULL AND region_code IS NULL AS accepted FROM v
