-- Orphan references between the sales and hospital tables, copies included.
SELECT 'sales_orders.customer_id' AS reference, count(*) FILTER (WHERE k.customer_id IS NULL) AS orphan_rows, count(*) AS checked_rows
FROM sales_orders t LEFT JOIN (SELECT DISTINCT customer_id FROM customer_accounts) k ON t.customer_id = k.customer_id
WHERE t.customer_id IS NOT NULL
UNION ALL
SELECT 'sales_orders.seller_id' AS reference, count(*) FILTER (WHERE k.employee_id IS NULL) AS orphan_rows, count(*) AS checked_rows
FROM sales_orders t LEFT JOIN (SELECT DISTINCT employee_id FROM staff) k ON t.seller_id = k.employee_id
WHERE t.seller_id IS NOT NULL
UNION ALL
SELECT 'staff.manager_id' AS reference, count(*) FILTER (WHERE k.employee_id IS NULL) AS orphan_rows, count(*) AS checked_rows
FROM staff t LEFT JOIN (SELECT DISTINCT employee_id FROM staff) k ON t.manager_id = k.employee_id
WHERE t.manager_id IS NOT NULL
UNION ALL
SELECT 'admissions.doctor_id' AS reference, count(*) FILTER (WHERE k.doctor_id IS NULL) AS orphan_rows, count(*) AS checked_rows
FROM admissions t LEFT JOIN (SELECT DISTINCT doctor_id FROM physicians) k ON t.doctor_id = k.doctor_id
WHERE t.doctor_id IS NOT NULL
UNION ALL
SELECT 'admissions.room_id+bed_id' AS reference, count(*) FILTER (WHERE k.room_id IS NULL) AS orphan_rows, count(*) AS checked_rows
FROM admissions t LEFT JOIN (SELECT DISTINCT room_id, bed_id FROM beds) k ON t.room_id = k.room_id AND t.bed_id = k.bed_id
WHERE t.room_id IS NOT NULL AND t.bed_id IS NOT NULL
UNION ALL
SELECT 'physicians.specialty_id' AS reference, count(*) FILTER (WHERE k.specialty_id IS NULL) AS orphan_rows, count(*) AS checked_rows
FROM physicians t LEFT JOIN (SELECT DISTINCT specialty_id FROM specialties) k ON t.specialty_id = k.specialty_id
WHERE t.specialty_id IS NOT NULL
UNION ALL
SELECT 'prescriptions.admission_id' AS reference, count(*) FILTER (WHERE k.admission_id IS NULL) AS orphan_rows, count(*) AS checked_rows
FROM prescriptions t LEFT JOIN (SELECT DISTINCT admission_id FROM admissions) k ON t.admission_id = k.admission_id
WHERE t.admission_id IS NOT NULL
UNION ALL
SELECT 'administrations.prescription_id' AS reference, count(*) FILTER (WHERE k.prescription_id IS NULL) AS orphan_rows, count(*) AS checked_rows
FROM administrations t LEFT JOIN (SELECT DISTINCT prescription_id FROM prescriptions) k ON t.prescription_id = k.prescription_id
WHERE t.prescription_id IS NOT NULL
UNION ALL
SELECT 'exams.admission_id' AS reference, count(*) FILTER (WHERE k.admission_id IS NULL) AS orphan_rows, count(*) AS checked_rows
FROM exams t LEFT JOIN (SELECT DISTINCT admission_id FROM admissions) k ON t.admission_id = k.admission_id
WHERE t.admission_id IS NOT NULL
