-- Hire-date and manager verdicts of every staff row taken as an insert (as of 2024-06-01).
WITH v AS (
  SELECT e.employee_id,
         CAST(CASE WHEN e.hired_at < TIMESTAMP '2024-06-01 00:00:00' THEN -20050 END AS INTEGER) AS hire_code,
         CAST(CASE WHEN e.manager_id IS NULL THEN NULL
                   WHEN m.employee_id IS NULL THEN 100
                   WHEN NOT contains(m.role_name, 'Gerente') OR e.region_id <> m.region_id THEN -20103 END AS INTEGER)
           AS manager_code
  FROM staff e LEFT JOIN staff m ON e.manager_id = m.employee_id)
SELECT *, hire_code IS NULL AND manager_code IS NULL AS accepted FROM v
