-- Exam count and cost subtotal per stay.
WITH es AS (SELECT admission_id, count(*) AS exam_count,
             CASE WHEN count(*) FILTER (WHERE exam_cost IS NULL) > 0 THEN NULL ELSE sum(round(exam_cost, 2)) END
             AS exam_charge
      FROM exams GROUP BY admission_id)
SELECT admission_id, exam_count, CAST(exam_charge AS DECIMAL(18,2)) AS exam_charge FROM es
