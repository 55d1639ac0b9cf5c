-- Administrations snapshot with the change feed applied; the largest seq per administration decides.
WITH s AS (SELECT DISTINCT * FROM administrations),
l AS (SELECT administration_id, arg_max({'op': op, 'img': "after"}, seq) AS last
      FROM (SELECT DISTINCT * FROM administration_changes) GROUP BY administration_id)
SELECT * FROM s WHERE administration_id NOT IN (SELECT administration_id FROM l)
UNION ALL
SELECT administration_id, last.img.prescription_id, last.img.given_at, last.img.given_by, last.img.dose_given
FROM l WHERE last.op <> 'DELETE'
