-- Violations of the order table's key, not-null, length and precision constraints.
SELECT order_id, 'order_id' AS column_name, 'primary_key' AS violation FROM sales_orders
GROUP BY order_id HAVING count(*) > 1
UNION SELECT order_id, 'order_id', 'not_null' FROM sales_orders WHERE order_id IS NULL
UNION SELECT order_id, 'ordered_at', 'not_null' FROM sales_orders WHERE ordered_at IS NULL
UNION SELECT order_id, 'address', 'length' FROM sales_orders WHERE length(address) > 80
UNION SELECT order_id, 'status', 'length' FROM sales_orders WHERE length(rtrim(status)) > 15
UNION SELECT order_id, 'total', 'precision' FROM sales_orders
      WHERE total IS NOT NULL AND TRY_CAST(total AS DECIMAL(11,2)) IS NULL
UNION SELECT order_id, 'discount', 'precision' FROM sales_orders
      WHERE discount IS NOT NULL AND TRY_CAST(discount AS DECIMAL(11,2)) IS NULL
UNION SELECT order_id, 'freight', 'precision' FROM sales_orders
      WHERE freight IS NOT NULL AND TRY_CAST(freight AS DECIMAL(11,2)) IS NULL
