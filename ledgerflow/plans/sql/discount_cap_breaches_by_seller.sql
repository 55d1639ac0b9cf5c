-- Orders with a discount above 20% of the total, per seller.
WITH o AS (SELECT DISTINCT * FROM sales_orders)
SELECT seller_id,
       count(*) FILTER (WHERE discount > total * 0.2) AS breaches,
       count(*) AS orders,
       CAST(sum(CASE WHEN discount > total * 0.2 THEN discount - total * 0.2 END) AS DECIMAL(18,2)) AS excess
FROM o GROUP BY seller_id
HAVING count(*) FILTER (WHERE discount > total * 0.2) > 0
