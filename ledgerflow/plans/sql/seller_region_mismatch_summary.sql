-- Orders whose seller and customer regions differ, per region pair.
WITH o AS (SELECT DISTINCT * FROM sales_orders)
SELECT s.region_id AS seller_region, c.region_id AS customer_region, count(*) AS orders,
       CAST(sum(o.total) AS DECIMAL(18,2)) AS total
FROM o JOIN staff s ON o.seller_id = s.employee_id JOIN customer_accounts c ON o.customer_id = c.customer_id
WHERE s.region_id <> c.region_id
GROUP BY ALL
