WITH l AS (
    SELECT e.*,
           CASE WHEN e.provider_id IS NULL THEN 'missing_provider'
                WHEN p.patient_id IS NULL THEN 'unknown_patient'
                WHEN e.visit_date IS NULL OR p.intake_date IS NULL
                     OR e.visit_date < p.intake_date THEN 'before_intake'
           END AS reason
    FROM encounters e LEFT JOIN patients p ON p.patient_id = e.patient_id
), k AS (
    SELECT *, row_number() OVER (PARTITION BY patient_id, provider_id, visit_date
                                 ORDER BY encounter_id) AS rn
    FROM l WHERE reason IS NULL
), enc AS (
    SELECT reason AS outcome FROM l WHERE reason IS NOT NULL
    UNION ALL SELECT CASE WHEN rn = 1 THEN 'kept' ELSE 'duplicate' END FROM k
), bil AS (
    SELECT CASE WHEN billing_id IN (SELECT billing_id FROM stg_billing) THEN 'kept'
                WHEN amount_paid IS NULL OR amount_billed IS NULL
                     OR amount_paid > amount_billed THEN 'amount_invalid'
                ELSE 'orphan' END AS outcome
    FROM billing
)
SELECT 'stg_patients' AS table_name, 'kept' AS outcome, count(*) AS row_count FROM patients
UNION ALL SELECT 'stg_encounters', outcome, count(*) FROM enc GROUP BY outcome
UNION ALL SELECT 'stg_billing', outcome, count(*) FROM bil GROUP BY outcome
