-- A bed held by active stays refuses others; a free bed goes to the first change with an active stay.
WITH c AS (SELECT DISTINCT * FROM admission_changes),
j AS (SELECT seq, admission_id, after.room_id AS room_id, after.bed_id AS bed_id,
             coalesce(upper(after.status) = 'ATIVA', false) AS active
      FROM c WHERE after.room_id IS NOT NULL AND after.bed_id IS NOT NULL
        AND (op = 'INSERT' OR op = 'UPDATE' AND upper(after.status) = 'ATIVA')),
h AS (SELECT DISTINCT room_id, bed_id, admission_id FROM admissions WHERE upper(status) = 'ATIVA'),
f AS (SELECT room_id, bed_id, arg_min(admission_id, seq) AS holder, min(seq) AS since
      FROM j WHERE active AND NOT EXISTS (FROM h WHERE h.room_id = j.room_id AND h.bed_id = j.bed_id)
      GROUP BY ALL),
r AS (SELECT seq FROM j WHERE EXISTS (FROM h WHERE h.room_id = j.room_id AND h.bed_id = j.bed_id
                                        AND h.admission_id <> j.admission_id)
                           OR EXISTS (FROM f WHERE f.room_id = j.room_id AND f.bed_id = j.bed_id
                                        AND f.holder <> j.admission_id AND f.since < j.seq))
SELECT c.seq, c.admission_id, c.op, r.seq IS NULL AS accepted, CASE WHEN r.seq IS NOT NULL THEN -20005 END AS error_code
FROM c LEFT JOIN r USING (seq)
