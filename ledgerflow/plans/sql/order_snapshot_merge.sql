-- Order snapshot with the change feed applied; the largest seq per order decides.
WITH s AS (SELECT DISTINCT * FROM sales_orders),
l AS (SELECT order_id, arg_max({'op': op, 'img': "after"}, seq) AS last
      FROM (SELECT DISTINCT * FROM order_changes) GROUP BY order_id)
SELECT * FROM s WHERE order_id NOT IN (SELECT order_id FROM l)
UNION ALL
SELECT order_id, last.img.customer_id, last.img.seller_id, last.img.ordered_at, last.img.total, last.img.discount,
       last.img.freight, last.img.address, last.img.status
FROM l WHERE last.op <> 'DELETE'
