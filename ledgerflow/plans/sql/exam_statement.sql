-- Exams of known stays in time order with line numbers and unrounded running totals.
WITH e AS (SELECT * FROM exams WHERE admission_id IN (SELECT admission_id FROM admissions)),
n AS (SELECT *, row_number() OVER w AS line_no, sum(exam_cost) OVER w AS rs,
             count(*) FILTER (WHERE exam_cost IS NULL) OVER w AS nn
      FROM e
      WINDOW w AS (PARTITION BY admission_id ORDER BY examined_at NULLS FIRST, exam_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT admission_id, CAST(line_no AS INTEGER) AS line_no, exam_id, examined_at, exam_type, finding, exam_cost,
       CAST(CASE WHEN nn > 0 THEN NULL ELSE rs END AS DECIMAL(18,2)) AS running_total
FROM n
