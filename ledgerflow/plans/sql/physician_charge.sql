-- Physician charge of every discharged stay of a staff doctor with a known specialty.
WITH a AS (SELECT DISTINCT * FROM admissions), phys AS (SELECT a.admission_id, CAST(trunc((epoch_us(a.discharged_at) - epoch_us(a.admitted_at)) / 86400000000.0) AS BIGINT) AS days, s.service_rate,
             CAST(trunc((epoch_us(a.discharged_at) - epoch_us(a.admitted_at)) / 86400000000.0) AS BIGINT) * s.service_rate AS physician_charge
      FROM a JOIN physicians p ON a.doctor_id = p.doctor_id AND p.register = 'EFETIVO'
      JOIN specialties s ON p.specialty_id = s.specialty_id
      WHERE a.discharged_at IS NOT NULL)
SELECT admission_id, days, service_rate, CAST(physician_charge AS DECIMAL(18,2)) AS physician_charge FROM phys
