-- Rows, extra copies, repeated keys and conflicting keys per table.
SELECT 'sales_orders' AS table_name, CAST(coalesce(sum(r), 0) AS BIGINT) AS total_rows,
       CAST(coalesce(sum(r) - sum(n), 0) AS BIGINT) AS extra_copies,
       count(*) FILTER (WHERE r > 1) AS repeated_keys, count(*) FILTER (WHERE n > 1) AS conflicting_keys
FROM (SELECT order_id, sum(c) AS r, count(*) AS n FROM (SELECT *, count(*) AS c FROM sales_orders GROUP BY ALL) GROUP BY order_id)
UNION ALL
SELECT 'order_changes' AS table_name, CAST(coalesce(sum(r), 0) AS BIGINT) AS total_rows,
       CAST(coalesce(sum(r) - sum(n), 0) AS BIGINT) AS extra_copies,
       count(*) FILTER (WHERE r > 1) AS repeated_keys, count(*) FILTER (WHERE n > 1) AS conflicting_keys
FROM (SELECT seq, sum(c) AS r, count(*) AS n FROM (SELECT *, count(*) AS c FROM order_changes GROUP BY ALL) GROUP BY seq)
UNION ALL
SELECT 'beds' AS table_name, CAST(coalesce(sum(r), 0) AS BIGINT) AS total_rows,
       CAST(coalesce(sum(r) - sum(n), 0) AS BIGINT) AS extra_copies,
       count(*) FILTER (WHERE r > 1) AS repeated_keys, count(*) FILTER (WHERE n > 1) AS conflicting_keys
FROM (SELECT room_id, bed_id, sum(c) AS r, count(*) AS n FROM (SELECT *, count(*) AS c FROM beds GROUP BY ALL) GROUP BY room_id, bed_id)
UNION ALL
SELECT 'admissions' AS table_name, CAST(coalesce(sum(r), 0) AS BIGINT) AS total_rows,
       CAST(coalesce(sum(r) - sum(n), 0) AS BIGINT) AS extra_copies,
       count(*) FILTER (WHERE r > 1) AS repeated_keys, count(*) FILTER (WHERE n > 1) AS conflicting_keys
FROM (SELECT admission_id, sum(c) AS r, count(*) AS n FROM (SELECT *, count(*) AS c FROM admissions GROUP BY ALL) GROUP BY admission_id)
UNION ALL
SELECT 'administrations' AS table_name, CAST(coalesce(sum(r), 0) AS BIGINT) AS total_rows,
       CAST(coalesce(sum(r) - sum(n), 0) AS BIGINT) AS extra_copies,
       count(*) FILTER (WHERE r > 1) AS repeated_keys, count(*) FILTER (WHERE n > 1) AS conflicting_keys
FROM (SELECT administration_id, sum(c) AS r, count(*) AS n FROM (SELECT *, count(*) AS c FROM administrations GROUP BY ALL) GROUP BY administration_id)
UNION ALL
SELECT 'administration_changes' AS table_name, CAST(coalesce(sum(r), 0) AS BIGINT) AS total_rows,
       CAST(coalesce(sum(r) - sum(n), 0) AS BIGINT) AS extra_copies,
       count(*) FILTER (WHERE r > 1) AS repeated_keys, count(*) FILTER (WHERE n > 1) AS conflicting_keys
FROM (SELECT seq, sum(c) AS r, count(*) AS n FROM (SELECT *, count(*) AS c FROM administration_changes GROUP BY ALL) GROUP BY seq)
