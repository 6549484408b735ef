WITH pk AS (
    SELECT 'patients' AS table_name, patient_id AS k, count(*) AS n FROM patients GROUP BY 2
    UNION ALL SELECT 'providers', provider_id, count(*) FROM providers GROUP BY 2
    UNION ALL SELECT 'encounters', encounter_id, count(*) FROM encounters GROUP BY 2
    UNION ALL SELECT 'billing', billing_id, count(*) FROM billing GROUP BY 2
), t AS (
    SELECT 'patients' AS table_name UNION ALL SELECT 'providers'
    UNION ALL SELECT 'encounters' UNION ALL SELECT 'billing'
)
SELECT t.table_name, 'primary_key' AS constraint_name,
       CAST(coalesce(sum(CASE WHEN pk.k IS NULL OR pk.n > 1 THEN pk.n ELSE 0 END), 0) AS BIGINT) AS violations
FROM t LEFT JOIN pk ON pk.table_name = t.table_name
GROUP BY t.table_name
UNION ALL
SELECT 'encounters', 'foreign_key_patient', count(*) FROM encounters e
WHERE e.patient_id IS NOT NULL AND e.patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
UNION ALL
SELECT 'diagnoses', 'foreign_key_patient', count(*) FROM diagnoses d
WHERE d.patient_id IS NOT NULL AND d.patient_id NOT IN (SELECT patient_id FROM patients WHERE patient_id IS NOT NULL)
