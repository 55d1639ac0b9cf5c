-- Medication charge of every stay, from the doses as delivered and as corrected, where they differ.
WITH b AS (SELECT DISTINCT * FROM administrations),
c AS (SELECT administration_id, arg_max({'op': op, 'img': "after"}, seq) AS last
      FROM administration_changes GROUP BY administration_id),
a AS (SELECT administration_id, prescription_id, dose_given FROM b
      WHERE administration_id NOT IN (SELECT administration_id FROM c)
      UNION ALL
      SELECT administration_id, last.img.prescription_id, last.img.dose_given FROM c WHERE last.op <> 'DELETE'),
l AS (SELECT 'before' AS side, prescription_id, dose_given FROM b
      UNION ALL SELECT 'after', prescription_id, dose_given FROM a),
m AS (SELECT side, admission_id, CAST(dose_given * 100 AS HUGEINT) * CAST(dose_cost * 100 AS HUGEINT) AS n,
             CAST(dosage * 100 AS HUGEINT) AS d
      FROM l JOIN prescriptions USING (prescription_id)),
p AS (SELECT side, admission_id,
             CASE WHEN d <> 0 THEN CAST(((2 * abs(n) + abs(d)) // (2 * abs(d)))
                                        * (CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END) AS DECIMAL(18,0))
                                   * CAST(0.01 AS DECIMAL(3,2)) END AS cost
      FROM m),
t AS (SELECT admission_id,
             CASE WHEN count(*) FILTER (WHERE side = 'before' AND cost IS NULL) = 0
                  THEN coalesce(sum(cost) FILTER (WHERE side = 'before'), 0) END AS x,
             CASE WHEN count(*) FILTER (WHERE side = 'after' AND cost IS NULL) = 0
                  THEN coalesce(sum(cost) FILTER (WHERE side = 'after'), 0) END AS y
      FROM p GROUP BY admission_id)
SELECT admission_id, CAST(x AS DECIMAL(18,2)) AS charge_before, CAST(y AS DECIMAL(18,2)) AS charge_after,
       CAST(y - x AS DECIMAL(18,2)) AS adjustment
FROM t WHERE x IS DISTINCT FROM y
