-- UPDATE changes of SET total = 1000.00 WHERE order_id % 5 = 0.
SELECT order_id * 3 + 1 AS seq, 'UPDATE' AS op, ordered_at + INTERVAL 1 HOUR AS changed_at, order_id,
       {'customer_id': customer_id, 'seller_id': seller_id, 'ordered_at': ordered_at, 'total': total, 'discount': discount, 'freight': freight, 'address': address, 'status': status} AS "before",
       {'customer_id': customer_id, 'seller_id': seller_id, 'ordered_at': ordered_at,
        'total': CAST(1000.00 AS DECIMAL(11,2)), 'discount': discount, 'freight': freight, 'address': address,
        'status': status} AS "after"
FROM (SELECT DISTINCT * FROM sales_orders) WHERE order_id % 5 = 0
