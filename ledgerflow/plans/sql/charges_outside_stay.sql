-- Doses, priced in integer cents, and exams dated outside the stay they are charged to.
WITH l AS (
  SELECT 'dose' AS kind, a.administration_id AS line_id, p.admission_id, a.given_at AS happened_at,
         CAST(a.dose_given * 100 AS HUGEINT) * CAST(p.dose_cost * 100 AS HUGEINT) AS n,
         CAST(p.dosage * 100 AS HUGEINT) AS d
  FROM (SELECT DISTINCT * FROM administrations) a JOIN prescriptions p USING (prescription_id)
  UNION ALL
  SELECT 'exam', exam_id, admission_id, examined_at, CAST(exam_cost * 100 AS HUGEINT), 1 FROM exams),
s AS (SELECT DISTINCT admission_id, admitted_at, left_at FROM admissions)
SELECT kind, line_id, admission_id, happened_at,
       CASE WHEN happened_at < admitted_at THEN 'before_entry' ELSE 'after_departure' END AS problem,
       CAST(CASE WHEN d <> 0 THEN CAST(((2 * abs(n) + abs(d)) // (2 * abs(d)))
                                       * (CASE WHEN (n < 0) <> (d < 0) THEN -1 ELSE 1 END) AS DECIMAL(18,0))
                                  * CAST(0.01 AS DECIMAL(3,2)) END AS DECIMAL(18,2)) AS amount
FROM l JOIN s USING (admission_id)
WHERE happened_at < admitted_at OR happened_at > left_at
