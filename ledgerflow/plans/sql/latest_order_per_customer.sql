-- The order with the latest time, then the largest id, of every customer.
SELECT customer_id, order_id, ordered_at, seller_id, total, status
FROM (SELECT DISTINCT * FROM sales_orders)
WHERE customer_id IS NOT NULL AND ordered_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ordered_at DESC, order_id DESC) = 1
