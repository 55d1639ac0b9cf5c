-- Active stays per stored reason that contains a search text.
SELECT p.reason_part, a.reason, count(DISTINCT a.admission_id) AS admission_count
FROM (VALUES ('fratura'), ('renal'), ('insuficiência')) p(reason_part)
JOIN admissions a ON upper(a.reason) LIKE '%' || upper(p.reason_part) || '%'
WHERE a.status = 'ATIVA'
GROUP BY ALL
