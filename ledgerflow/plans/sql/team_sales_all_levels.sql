-- Non-cancelled 2023 sales by everyone below each manager, at any depth.
WITH RECURSIVE chain(employee_id, manager_id, level, path) AS (
    SELECT employee_id, manager_id, 1, [employee_id] FROM staff
    WHERE manager_id IS NOT NULL AND manager_id <> employee_id
    UNION ALL
    SELECT c.employee_id, s.manager_id, c.level + 1, list_append(c.path, c.manager_id)
    FROM chain c JOIN staff s ON s.employee_id = c.manager_id
    WHERE s.manager_id IS NOT NULL AND NOT list_contains(list_append(c.path, c.manager_id), s.manager_id)
),
o AS (SELECT DISTINCT * FROM sales_orders WHERE ordered_at BETWEEN TIMESTAMP '2023-01-01 00:00:00' AND TIMESTAMP '2023-12-31 00:00:00' AND rtrim(status) IS NOT NULL AND rtrim(status) <> 'CANCELADO')
SELECT c.manager_id, CAST(sum(o.total) AS DECIMAL(18,2)) AS total, count(*) AS orders,
       count(DISTINCT o.seller_id) AS sellers
FROM o JOIN chain c ON o.seller_id = c.employee_id
GROUP BY c.manager_id
