-- Exams, cost and abnormal findings per exam type and month.
SELECT exam_type_id, CAST(date_trunc('month', examined_at) AS DATE) AS month, count(*) AS exams,
       CAST(sum(exam_cost) AS DECIMAL(18,2)) AS cost,
       count(*) FILTER (WHERE upper(trim(finding)) <> 'NORMAL') AS abnormal
FROM exams GROUP BY ALL
