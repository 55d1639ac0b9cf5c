-- Non-cancelled sales per seller region and month.
WITH o AS (SELECT DISTINCT * FROM sales_orders WHERE ordered_at IS NOT NULL AND rtrim(status) IS NOT NULL AND rtrim(status) <> 'CANCELADO')
SELECT s.region_id, CAST(date_trunc('month', o.ordered_at) AS DATE) AS month,
       CAST(sum(o.total) AS DECIMAL(18,2)) AS sales, count(*) AS order_count
FROM o LEFT JOIN staff s ON o.seller_id = s.employee_id
GROUP BY ALL
