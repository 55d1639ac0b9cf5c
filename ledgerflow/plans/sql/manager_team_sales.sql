-- Non-cancelled 2023 sales of each manager's direct reports.
WITH o AS (SELECT DISTINCT * FROM sales_orders)
SELECT s.manager_id, CAST(sum(o.total) AS DECIMAL(18,2)) AS total
FROM o JOIN staff s ON o.seller_id = s.employee_id
WHERE s.manager_id IS NOT NULL AND o.ordered_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00' AND rtrim(status) IS NOT NULL AND rtrim(status) <> 'CANCELADO'
GROUP BY s.manager_id
