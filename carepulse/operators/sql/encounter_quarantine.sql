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
)
SELECT encounter_id, patient_id, provider_id, visit_date, visit_type, department, duration_minutes,
       show_status, CAST(recorded_at AS TIMESTAMP) AS recorded_at, reason AS reject_reason
FROM l WHERE reason IS NOT NULL
UNION ALL
SELECT encounter_id, patient_id, provider_id, visit_date, visit_type, department, duration_minutes,
       show_status, CAST(recorded_at AS TIMESTAMP), 'duplicate'
FROM k WHERE rn > 1
