-- Sales, 5% commission and net sales per role-2 seller over 2023.
WITH o AS (SELECT DISTINCT * FROM sales_orders),
s AS (SELECT o.seller_id, sum(o.total) AS sales
      FROM o JOIN staff e ON o.seller_id = e.employee_id
      WHERE e.role_id = 2 AND o.ordered_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00' AND rtrim(status) IS NOT NULL AND rtrim(status) <> 'CANCELADO'
      GROUP BY o.seller_id)
SELECT seller_id, CAST(sales AS DECIMAL(18,2)) AS sales,
       CAST(round(sales * CAST(0.05 AS DECIMAL(3,2)), 2) AS DECIMAL(18,2)) AS commission,
       CAST(round(sales * CAST(0.95 AS DECIMAL(3,2)), 2) AS DECIMAL(18,2)) AS net_of_commission
FROM s
