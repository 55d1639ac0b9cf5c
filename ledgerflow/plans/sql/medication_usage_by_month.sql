-- Doses, amount given, priced cost and unpriced lines per medication and month.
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
      FROM l)
SELECT medication_id, CAST(date_trunc('month', given_at) AS DATE) AS month, count(*) AS doses,
       CAST(sum(dose_given) AS DECIMAL(18,2)) AS amount, CAST(sum(lc) AS DECIMAL(18,2)) AS cost,
       count(*) FILTER (WHERE lc IS NULL) AS unpriced
FROM m GROUP BY ALL
