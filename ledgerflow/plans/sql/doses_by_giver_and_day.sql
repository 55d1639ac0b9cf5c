-- Doses, distinct stays served and amount per giver and calendar day.
WITH a AS (SELECT DISTINCT * FROM administrations)
SELECT a.given_by, CAST(a.given_at AS DATE) AS day, count(*) AS doses, count(DISTINCT p.admission_id) AS stays,
       CAST(sum(a.dose_given) AS DECIMAL(18,2)) AS amount
FROM a LEFT JOIN prescriptions p ON a.prescription_id = p.prescription_id
GROUP BY ALL
