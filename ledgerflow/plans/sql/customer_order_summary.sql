-- 2023 orders per stored trade name containing 'mercado', case ignored; cancelled orders count.
WITH o AS (SELECT DISTINCT * FROM sales_orders)
SELECT c.trade_name, CAST(sum(o.total) AS DECIMAL(18,2)) AS total, count(*) AS order_count
FROM o JOIN customer_accounts c ON o.customer_id = c.customer_id
WHERE o.ordered_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00' AND upper(c.trade_name) LIKE '%' || upper('mercado') || '%'
GROUP BY c.trade_name
