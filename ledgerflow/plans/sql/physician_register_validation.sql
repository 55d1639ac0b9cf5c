-- Register entries checked against the contract type (resident register: must be 'residente').
WITH v AS (
  SELECT doctor_id, register,
         CAST(CASE WHEN contract_type IS NULL THEN -20001
                   WHEN register = 'EFETIVO' AND lower(contract_type) = 'residente' THEN -20002
                   WHEN register = 'RESIDENTE' AND lower(contract_type) <> 'residente' THEN -20002 END AS INTEGER)
           AS error_code
  FROM physicians WHERE register IN ('EFETIVO', 'RESIDENTE'))
SELECT doctor_id, register, error_code IS NULL AS accepted, error_code FROM v
