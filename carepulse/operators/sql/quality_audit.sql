WITH c AS (
    SELECT city, upper(trim(replace(city, '  ', ' '), ' ')) AS std, count(*) AS n
    FROM patients WHERE city IS NOT NULL GROUP BY 1, 2
), r AS (
    SELECT n, row_number() OVER (PARTITION BY std ORDER BY n DESC, city) AS rn FROM c
)
SELECT 'missing_provider' AS issue, count(*) AS affected_count FROM encounters WHERE provider_id IS NULL
UNION ALL
SELECT 'visit_before_intake', count(*) FROM encounters e JOIN patients p ON p.patient_id = e.patient_id
WHERE e.visit_date < p.intake_date
UNION ALL
SELECT 'duplicate_encounter_groups', count(*) FROM (
    SELECT 1 FROM encounters GROUP BY patient_id, provider_id, visit_date HAVING count(*) > 1) d
UNION ALL
SELECT 'overpayment', count(*) FROM billing WHERE amount_paid > amount_billed
UNION ALL
SELECT 'orphan_billing', count(*) FROM billing b
WHERE NOT EXISTS (SELECT 1 FROM encounters e WHERE e.encounter_id = b.encounter_id)
UNION ALL
SELECT 'city_formatting', CAST(coalesce(sum(n), 0) AS BIGINT) FROM r WHERE rn > 1
