-- Per patient: stays, first and last entry, open stays and distinct recorded names.
SELECT patient_id, count(*) AS stays, min(admitted_at) AS first_admitted, max(admitted_at) AS last_admitted,
       count(*) FILTER (WHERE discharged_at IS NULL) AS open_stays,
       coalesce(list_sort(array_agg(DISTINCT patient_name) FILTER (WHERE patient_name IS NOT NULL)), []) AS names
FROM (SELECT DISTINCT * FROM admissions) WHERE patient_id IS NOT NULL
GROUP BY patient_id
