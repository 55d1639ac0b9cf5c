-- Priced medication lines costing more than three times their medication's mean line.
WITH ad AS (SELECT DISTINCT * FROM administrations),
l AS (SELECT ad.administration_id, p.admission_id, p.medication_id, ad.given_at, ad.given_by, p.medication_name, ad.dose_given,
             p.dose_cost, p.dosage,
             CAST(ad.dose_given * 100 AS HUGEINT) AS g, CAST(p.dose_cost * 100 AS HUGEINT) AS c,
             CAST(p.dosage * 100 AS HUGEINT) AS d
      FROM ad JOIN prescriptions p ON ad.prescription_id = p.prescription_id),
m AS (SELECT *, CASE WHEN d = 0 THEN NULL
                ELSE CAST(((2 * abs(c * g) + abs(d)) // (2 * abs(d)))
                          * (CASE WHEN (c * g < 0) <> (d < 0) THEN -1 ELSE 1 END) AS DECIMAL(18,0))
                     * CAST(0.01 AS DECIMAL(3,2)) END AS lc
      FROM l),
p AS (SELECT * FROM m WHERE lc IS NOT NULL),
t AS (SELECT medication_id, count(*) AS n, sum(lc) AS total FROM p GROUP BY medication_id)
SELECT p.administration_id, p.admission_id, p.medication_id, CAST(p.lc AS DECIMAL(18,2)) AS line_cost,
       t.n AS medication_lines, CAST(t.total AS DECIMAL(18,2)) AS medication_total
FROM p JOIN t ON p.medication_id = t.medication_id
WHERE t.total > 0 AND p.lc * t.n > t.total * 3
