-- Stays whose status disagrees with their times, or whose times are out of order.
WITH a AS (SELECT DISTINCT * FROM admissions)
SELECT admission_id, 'active_but_discharged' AS problem FROM a
WHERE upper(trim(status)) = 'ATIVA' AND discharged_at IS NOT NULL
UNION ALL SELECT admission_id, 'closed_but_open' FROM a
WHERE status IS NOT NULL AND upper(trim(status)) <> 'ATIVA' AND discharged_at IS NULL
UNION ALL SELECT admission_id, 'discharge_before_entry' FROM a WHERE discharged_at < admitted_at
UNION ALL SELECT admission_id, 'departure_before_discharge' FROM a WHERE left_at < discharged_at
UNION ALL SELECT admission_id, 'departure_without_discharge' FROM a WHERE left_at IS NOT NULL AND discharged_at IS NULL
