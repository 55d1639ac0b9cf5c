-- Stays taken as inserts in entry order; a bed held by an earlier active stay rejects with -20005.
WITH a AS (SELECT DISTINCT * FROM admissions),
v AS (SELECT x.admission_id,
             EXISTS (SELECT 1 FROM a y
                     WHERE y.room_id = x.room_id AND y.bed_id = x.bed_id AND upper(y.status) = 'ATIVA'
                       AND (y.admitted_at < x.admitted_at
                            OR (y.admitted_at = x.admitted_at AND y.admission_id < x.admission_id))) AS taken
      FROM a x)
SELECT admission_id, NOT taken AS accepted, CAST(CASE WHEN taken THEN -20005 END AS INTEGER) AS error_code FROM v
