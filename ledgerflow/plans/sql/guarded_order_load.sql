-- Orders after the changes that pass the rules and fit the table at their turn.
WITH c AS (SELECT DISTINCT * FROM order_changes),
v AS (SELECT c.*, NOT coalesce(op = 'INSERT' AND c."after".discount > c."after".total * 0.2, false)
               AND (op = 'DELETE' OR s.employee_id IS NOT NULL AND u.customer_id IS NOT NULL
                                     AND coalesce(s.region_id = u.region_id, true)) AS passes
      FROM c LEFT JOIN staff s ON c."after".seller_id = s.employee_id
             LEFT JOIN customer_accounts u ON c."after".customer_id = u.customer_id),
e AS (SELECT *, coalesce(
               last_value(CASE WHEN op = 'DELETE' THEN false WHEN op = 'INSERT' AND passes THEN true END IGNORE NULLS)
                 OVER (PARTITION BY order_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
               order_id IN (SELECT order_id FROM sales_orders)) AS there
      FROM v),
l AS (SELECT order_id, arg_max({'op': op, 'img': "after"}, seq) AS last
      FROM e WHERE passes AND there = (op <> 'INSERT') GROUP BY order_id)
SELECT DISTINCT * FROM sales_orders WHERE order_id NOT IN (SELECT order_id FROM l)
UNION ALL
SELECT order_id, last.img.customer_id, last.img.seller_id, last.img.ordered_at, last.img.total, last.img.discount,
       last.img.freight, last.img.address, last.img.status
FROM l WHERE last.op <> 'DELETE'
