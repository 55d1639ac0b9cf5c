-- DELETE changes of DELETE WHERE order_id % 50 = 1.
SELECT order_id * 3 + 2 AS seq, 'DELETE' AS op, ordered_at + INTERVAL 2 HOUR AS changed_at, order_id,
       {'customer_id': customer_id, 'seller_id': seller_id, 'ordered_at': ordered_at, 'total': total, 'discount': discount, 'freight': freight, 'address': address, 'status': status} AS "before",
       CAST(NULL AS STRUCT(customer_id BIGINT, seller_id BIGINT, ordered_at TIMESTAMP, total DECIMAL(11,2),
                           discount DECIMAL(11,2), freight DECIMAL(11,2), address VARCHAR, status VARCHAR)) AS "after"
FROM (SELECT DISTINCT * FROM sales_orders) WHERE order_id % 50 = 1
