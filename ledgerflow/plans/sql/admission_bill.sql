-- Full bill of every stay: four parts, total and error code.
WITH a AS (SELECT DISTINCT * FROM admissions), r AS (SELECT room_id, bed_id,
             count(DISTINCT daily_rate) + max(CASE WHEN daily_rate IS NULL THEN 1 ELSE 0 END) AS n,
             min(daily_rate) AS v
      FROM beds GROUP BY room_id, bed_id), room AS (SELECT a.admission_id, CAST(trunc((epoch_us(a.left_at) - epoch_us(a.admitted_at)) / 86400000000.0) AS BIGINT) AS days, r.v AS daily_rate,
             round(CAST(trunc((epoch_us(a.left_at) - epoch_us(a.admitted_at)) / 86400000000.0) AS BIGINT) * r.v, 2) AS amt
      FROM a JOIN r ON a.room_id = r.room_id AND a.bed_id = r.bed_id
      WHERE a.left_at IS NOT NULL AND r.n = 1), phys AS (SELECT a.admission_id, CAST(trunc((epoch_us(a.discharged_at) - epoch_us(a.admitted_at)) / 86400000000.0) AS BIGINT) AS days, s.service_rate,
             CAST(trunc((epoch_us(a.discharged_at) - epoch_us(a.admitted_at)) / 86400000000.0) AS BIGINT) * s.service_rate AS physician_charge
      FROM a JOIN physicians p ON a.doctor_id = p.doctor_id AND p.register = 'EFETIVO'
      JOIN specialties s ON p.specialty_id = s.specialty_id
      WHERE a.discharged_at IS NOT NULL), ad AS (SELECT DISTINCT * FROM administrations),
l AS (SELECT ad.administration_id, p.admission_id, ad.given_at, ad.given_by, p.medication_name, ad.dose_given,
             p.dose_cost, p.dosage,
             CAST(ad.dose_given * 100 AS HUGEINT) AS g, CAST(p.dose_cost * 100 AS HUGEINT) AS c,
             CAST(p.dosage * 100 AS HUGEINT) AS d
      FROM ad JOIN prescriptions p ON ad.prescription_id = p.prescription_id),
m AS (SELECT *, CASE WHEN d = 0 THEN NULL
                ELSE CAST(((2 * abs(c * g) + abs(d)) // (2 * abs(d)))
                          * (CASE WHEN (c * g < 0) <> (d < 0) THEN -1 ELSE 1 END) AS DECIMAL(18,0))
                     * CAST(0.01 AS DECIMAL(3,2)) END AS lc
      FROM l), ms AS (SELECT admission_id, count(*) AS lines,
             CASE WHEN count(*) FILTER (WHERE lc IS NULL) > 0 THEN NULL ELSE sum(lc) END AS subtotal,
             count(*) FILTER (WHERE dosage = 0) AS zero_lines
      FROM m GROUP BY admission_id), es AS (SELECT admission_id, count(*) AS exam_count,
             CASE WHEN count(*) FILTER (WHERE exam_cost IS NULL) > 0 THEN NULL ELSE sum(round(exam_cost, 2)) END
             AS exam_charge
      FROM exams GROUP BY admission_id), bill AS (
  SELECT a.admission_id,
         CAST(CASE WHEN room.amt >= 0 AND room.amt < 1 THEN room.daily_rate ELSE room.amt END AS DECIMAL(18,2))
           AS room_charge,
         CAST(phys.physician_charge AS DECIMAL(18,2)) AS physician_charge,
         CAST(CASE WHEN ms.lines IS NULL THEN 0 ELSE ms.subtotal END AS DECIMAL(18,2)) AS medication_charge,
         CAST(CASE WHEN es.exam_count IS NULL THEN 0 ELSE es.exam_charge END AS DECIMAL(18,2)) AS exam_charge,
         CAST(CASE WHEN room.admission_id IS NULL OR phys.admission_id IS NULL THEN -20035
              WHEN coalesce(ms.zero_lines, 0) > 0 THEN -1476 END AS INTEGER) AS error_code
  FROM a LEFT JOIN room ON room.admission_id = a.admission_id
         LEFT JOIN phys ON phys.admission_id = a.admission_id
         LEFT JOIN ms ON ms.admission_id = a.admission_id
         LEFT JOIN es ON es.admission_id = a.admission_id),
bills AS (SELECT admission_id, room_charge, physician_charge, medication_charge, exam_charge,
                 CAST(CASE WHEN error_code IS NULL
                      THEN room_charge + physician_charge + medication_charge + exam_charge END AS DECIMAL(18,2))
                 AS total, error_code
          FROM bill)
SELECT * FROM bills
