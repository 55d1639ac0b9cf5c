-- Per-bed replay of claims and releases, one event at a time, carrying the bed's occupant.
WITH RECURSIVE a AS (SELECT DISTINCT * FROM admissions WHERE room_id IS NOT NULL AND bed_id IS NOT NULL),
ev AS (SELECT room_id, bed_id, admission_id AS sid, admitted_at AS t, 1 AS kind FROM a
       UNION ALL
       SELECT room_id, bed_id, admission_id, left_at, 0 FROM a WHERE left_at IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY room_id, bed_id ORDER BY t, kind, sid) AS i FROM ev),
r(room_id, bed_id, i, occupant, sid, kind, ok) AS (
    SELECT room_id, bed_id, i, CASE WHEN kind = 1 THEN sid END, sid, kind, CASE WHEN kind = 1 THEN true END
    FROM o WHERE i = 1
    UNION ALL
    SELECT o.room_id, o.bed_id, o.i,
           CASE WHEN o.kind = 1 THEN coalesce(r.occupant, o.sid)
                WHEN r.occupant = o.sid THEN NULL ELSE r.occupant END,
           o.sid, o.kind,
           CASE WHEN o.kind = 1 THEN r.occupant IS NULL END
    FROM r JOIN o ON o.room_id = r.room_id AND o.bed_id = r.bed_id AND o.i = r.i + 1)
SELECT sid AS admission_id, ok AS accepted, CAST(CASE WHEN NOT ok THEN -20005 END AS INTEGER) AS error_code
FROM r WHERE kind = 1
