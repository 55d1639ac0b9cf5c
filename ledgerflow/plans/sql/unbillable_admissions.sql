-- Stays per cause that prevents a bill.
WITH a AS (SELECT DISTINCT * FROM admissions), r AS (SELECT room_id, bed_id,
             count(DISTINCT daily_rate) + max(CASE WHEN daily_rate IS NULL THEN 1 ELSE 0 END) AS n,
             min(daily_rate) AS v
      FROM beds GROUP BY room_id, bed_id),
z AS (SELECT DISTINCT p.admission_id FROM administrations ad
      JOIN prescriptions p ON ad.prescription_id = p.prescription_id WHERE p.dosage = 0),
s AS (SELECT a.admission_id, a.left_at, a.discharged_at, r.n,
             p.doctor_id AS staff_doctor, sp.specialty_id AS spec, z.admission_id AS zero
      FROM a LEFT JOIN r ON a.room_id = r.room_id AND a.bed_id = r.bed_id
      LEFT JOIN physicians p ON a.doctor_id = p.doctor_id AND p.register = 'EFETIVO'
      LEFT JOIN specialties sp ON p.specialty_id = sp.specialty_id
      LEFT JOIN z ON z.admission_id = a.admission_id),
c AS (SELECT 'no_departure' AS cause FROM s WHERE left_at IS NULL
      UNION ALL SELECT 'no_discharge' FROM s WHERE discharged_at IS NULL
      UNION ALL SELECT 'bed_missing' FROM s WHERE n IS NULL
      UNION ALL SELECT 'bed_ambiguous' FROM s WHERE n > 1
      UNION ALL SELECT 'not_staff_doctor' FROM s WHERE staff_doctor IS NULL
      UNION ALL SELECT 'specialty_missing' FROM s WHERE staff_doctor IS NOT NULL AND spec IS NULL
      UNION ALL SELECT 'zero_dosage' FROM s WHERE zero IS NOT NULL)
SELECT cause, count(*) AS stays FROM c GROUP BY cause
