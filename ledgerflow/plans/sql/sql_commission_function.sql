-- Sales of 2023 less 5% commission for every seller; NULL for other staff and without sales.
SELECT e.employee_id, CAST(round(sum(o.total) * CAST(0.95 AS DECIMAL(3,2)), 2) AS DECIMAL(18,2)) AS net_of_commission
FROM staff e LEFT JOIN (SELECT DISTINCT * FROM sales_orders) o
  ON o.seller_id = e.employee_id AND e.role_id = 2 AND rtrim(o.status) <> 'CANCELADO'
     AND o.ordered_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00'
GROUP BY e.employee_id
