-- Violations of the admissions table's key, not-null and length constraints.
SELECT admission_id, 'admission_id' AS column_name, 'primary_key' AS violation FROM admissions
GROUP BY admission_id HAVING count(*) > 1
UNION SELECT admission_id, 'patient_id', 'not_null' FROM admissions WHERE patient_id IS NULL
UNION SELECT admission_id, 'doctor_id', 'not_null' FROM admissions WHERE doctor_id IS NULL
UNION SELECT admission_id, 'room_id', 'not_null' FROM admissions WHERE room_id IS NULL
UNION SELECT admission_id, 'bed_id', 'not_null' FROM admissions WHERE bed_id IS NULL
UNION SELECT admission_id, 'admitted_at', 'not_null' FROM admissions WHERE admitted_at IS NULL
UNION SELECT admission_id, 'reason', 'length' FROM admissions WHERE length(reason) > 40
