-- Staff rows with a role earning strictly more than each employee.
SELECT e.employee_id,
       CAST(CASE WHEN e.salary IS NULL THEN 0
            ELSE (SELECT count(*) FROM staff x WHERE x.role_id IS NOT NULL AND x.salary > e.salary) END AS BIGINT)
       AS higher_paid
FROM staff e
