SELECT 'patients' AS table_name, count(*) AS row_count FROM patients
UNION ALL SELECT 'providers', count(*) FROM providers
UNION ALL SELECT 'encounters', count(*) FROM encounters
UNION ALL SELECT 'diagnoses', count(*) FROM diagnoses
UNION ALL SELECT 'billing', count(*) FROM billing
