-- Per role id: staff, stored role-name spellings, spellings left after folding case and blanks.
SELECT role_id, count(*) AS staff, count(DISTINCT role_name) AS stored_names,
       count(DISTINCT upper(regexp_replace(trim(role_name), '\s+', ' ', 'g'))) AS folded_names,
       list_sort(array_agg(DISTINCT role_name)) AS names
FROM staff WHERE role_name IS NOT NULL GROUP BY role_id
