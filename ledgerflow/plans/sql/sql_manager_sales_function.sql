-- Direct-team 2023 sales for every employee taken as a manager; NULL without sales.
WITH o AS (SELECT DISTINCT * FROM sales_orders WHERE ordered_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00' AND rtrim(status) IS NOT NULL AND rtrim(status) <> 'CANCELADO'),
t AS (SELECT s.manager_id, sum(o.total) AS total FROM o JOIN staff s ON o.seller_id = s.employee_id
      GROUP BY s.manager_id)
SELECT e.employee_id, CAST(t.total AS DECIMAL(18,2)) AS total
FROM staff e LEFT JOIN t ON t.manager_id = e.employee_id
