-- Top ten managers by direct-team 2023 sales, ties to the smaller id.
WITH o AS (SELECT DISTINCT * FROM sales_orders),
t AS (SELECT s.manager_id, sum(o.total) AS total
      FROM o JOIN staff s ON o.seller_id = s.employee_id
      WHERE s.manager_id IS NOT NULL AND o.ordered_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00' AND rtrim(status) IS NOT NULL AND rtrim(status) <> 'CANCELADO'
      GROUP BY s.manager_id),
r AS (SELECT row_number() OVER (ORDER BY total DESC, manager_id) AS rank, manager_id, total
      FROM t WHERE total IS NOT NULL)
SELECT CAST(rank AS INTEGER) AS rank, manager_id, CAST(total AS DECIMAL(18,2)) AS total FROM r WHERE rank <= 10
