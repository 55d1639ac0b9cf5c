-- One INSERT change per cancelled order, which is issued again as an open one.
WITH o AS (SELECT DISTINCT * FROM sales_orders),
n AS (SELECT o.* EXCLUDE (order_id),
             (SELECT max(order_id) FROM o) + row_number() OVER (ORDER BY order_id) AS order_id
      FROM o WHERE rtrim(status) = 'CANCELADO')
SELECT 3 * order_id AS seq, 'INSERT' AS op, TIMESTAMP '2025-01-01 00:00:00' AS changed_at, order_id, NULL AS before,
       {'customer_id': customer_id, 'seller_id': seller_id, 'ordered_at': TIMESTAMP '2025-01-01 00:00:00',
        'total': total, 'discount': discount, 'freight': freight, 'address': address, 'status': 'ABERTO'} AS after
FROM n
