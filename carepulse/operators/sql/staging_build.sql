SELECT 'stg_patients' AS table_name, count(*) AS row_count FROM stg_patients
UNION ALL SELECT 'stg_encounters', count(*) FROM stg_encounters
UNION ALL SELECT 'stg_billing', count(*) FROM stg_billing
