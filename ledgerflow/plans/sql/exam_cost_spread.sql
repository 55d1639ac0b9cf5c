-- Per exam type: exams, distinct recorded costs, lowest, highest and their gap.
SELECT exam_type_id, count(*) AS exams, count(DISTINCT exam_cost) AS prices,
       min(exam_cost) AS lowest, max(exam_cost) AS highest,
       CAST(max(exam_cost) - min(exam_cost) AS DECIMAL(18,2)) AS spread
FROM exams GROUP BY exam_type_id
