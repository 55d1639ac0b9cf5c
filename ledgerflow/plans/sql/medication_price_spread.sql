-- Per medication: prescriptions, distinct dose prices, lowest, highest and their gap.
SELECT medication_id, count(*) AS prescriptions, count(DISTINCT dose_cost) AS prices,
       min(dose_cost) AS lowest, max(dose_cost) AS highest,
       CAST(max(dose_cost) - min(dose_cost) AS DECIMAL(18,2)) AS spread
FROM prescriptions GROUP BY medication_id
