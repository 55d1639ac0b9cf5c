-- Priced medication lines, computed in integer cents, with each stay's subtotal.
WITH ad AS (SELECT DISTINCT * FROM administrations),
l AS (SELECT ad.administration_id, p.admission_id, ad.given_at, ad.given_by, p.medication_name, ad.dose_given,
             p.dose_cost, p.dosage,
             CAST(ad.dose_given * 100 AS HUGEINT) AS g, CAST(p.dose_cost * 100 AS HUGEINT) AS c,
             CAST(p.dosage * 100 AS HUGEINT) AS d
      FROM ad JOIN prescriptions p ON ad.prescription_id = p.prescription_id),
m AS (SELECT *, CASE WHEN d = 0 THEN NULL
                ELSE CAST(((2 * abs(c * g) + abs(d)) // (2 * abs(d)))
                          * (CASE WHEN (c * g < 0) <> (d < 0) THEN -1 ELSE 1 END) AS DECIMAL(18,0))
                     * CAST(0.01 AS DECIMAL(3,2)) END AS lc
      FROM l)
SELECT administration_id, admission_id, given_at, given_by, medication_name, dose_given, dose_cost, dosage,
       CAST(lc AS DECIMAL(18,2)) AS line_cost,
       CAST(CASE WHEN count(*) FILTER (WHERE lc IS NULL) OVER (PARTITION BY admission_id) > 0 THEN NULL
            ELSE sum(lc) OVER (PARTITION BY admission_id) END AS DECIMAL(18,2)) AS subtotal
FROM m
