-- Medication log: one message per distinct administration change, numbered in seq order.
SELECT row_number() OVER (ORDER BY seq) AS log_id, seq, administration_id, op,
       date_trunc('second', changed_at) AS logged_at,
       CASE op
         WHEN 'INSERT' THEN concat('INSERINDO NA TABELA APLICACAO:', ' PRESCRICAO: ', coalesce(CAST("after".prescription_id AS VARCHAR), ''),
              ' DATA/HORA: ', coalesce(strftime("after".given_at, '%d-%m-%Y %H:%M:%S'), ''),
              ' APLICADO POR: ', coalesce("after".given_by, ''),
              ' DOSE: ', coalesce(CAST("after".dose_given AS VARCHAR), ''))
         WHEN 'UPDATE' THEN concat('ATUALIZANDO A TABELA APLICACAO:', ' PRESCRICAO ANTIGA: ', coalesce(CAST("before".prescription_id AS VARCHAR), ''),
              ' DATA/HORA ANTIGA: ', coalesce(strftime("before".given_at, '%d-%m-%Y %H:%M:%S'), ''),
              ' APLICADO POR ANTIGA: ', coalesce("before".given_by, ''),
              ' DOSE ANTIGA: ', coalesce(CAST("before".dose_given AS VARCHAR), ''), ' PRESCRICAO NOVA: ', coalesce(CAST("after".prescription_id AS VARCHAR), ''),
              ' DATA/HORA NOVA: ', coalesce(strftime("after".given_at, '%d-%m-%Y %H:%M:%S'), ''),
              ' APLICADO POR NOVA: ', coalesce("after".given_by, ''),
              ' DOSE NOVA: ', coalesce(CAST("after".dose_given AS VARCHAR), ''))
         WHEN 'DELETE' THEN concat('DELETANDO LINHA NA TABELA APLICACAO:', ' PRESCRICAO: ', coalesce(CAST("before".prescription_id AS VARCHAR), ''),
              ' DATA/HORA: ', coalesce(strftime("before".given_at, '%d-%m-%Y %H:%M:%S'), ''),
              ' APLICADO POR: ', coalesce("before".given_by, ''),
              ' DOSE: ', coalesce(CAST("before".dose_given AS VARCHAR), ''))
       END AS message
FROM (SELECT DISTINCT * FROM administration_changes) WHERE op IN ('INSERT', 'UPDATE', 'DELETE')
