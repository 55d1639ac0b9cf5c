-- Stays with status exactly 'ATIVA' per stored reason containing 'fratura', case ignored.
SELECT reason, count(*) AS admission_count FROM (SELECT DISTINCT * FROM admissions)
WHERE status = 'ATIVA' AND upper(reason) LIKE '%' || upper('fratura') || '%'
GROUP BY reason
