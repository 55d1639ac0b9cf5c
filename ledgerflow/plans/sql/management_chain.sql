-- Every employee's chain of managers; cycles end before a repeated employee.
WITH RECURSIVE chain(employee_id, manager_id, level, path) AS (
    SELECT employee_id, manager_id, 1, [employee_id] FROM staff
    WHERE manager_id IS NOT NULL AND manager_id <> employee_id
    UNION ALL
    SELECT c.employee_id, s.manager_id, c.level + 1, list_append(c.path, c.manager_id)
    FROM chain c JOIN staff s ON s.employee_id = c.manager_id
    WHERE s.manager_id IS NOT NULL AND NOT list_contains(list_append(c.path, c.manager_id), s.manager_id)
)
SELECT employee_id, manager_id, CAST(level AS INTEGER) AS level FROM chain
