-- Pairs of stays whose occupancy of the same bed overlaps.
WITH a AS (SELECT DISTINCT * FROM admissions
           WHERE room_id IS NOT NULL AND bed_id IS NOT NULL AND (left_at IS NULL OR left_at > admitted_at))
SELECT x.admission_id AS first_admission_id, y.admission_id AS second_admission_id, x.room_id, x.bed_id,
       greatest(x.admitted_at, y.admitted_at) AS overlap_start,
       CASE WHEN x.left_at IS NULL THEN y.left_at WHEN y.left_at IS NULL THEN x.left_at
            ELSE least(x.left_at, y.left_at) END AS overlap_end
FROM a x JOIN a y ON x.room_id = y.room_id AND x.bed_id = y.bed_id AND x.admission_id < y.admission_id
WHERE (y.left_at IS NULL OR x.admitted_at < y.left_at) AND (x.left_at IS NULL OR y.admitted_at < x.left_at)
