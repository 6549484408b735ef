WITH audited AS (
    SELECT e.encounter_id, e.patient_id, e.provider_id, e.visit_date, e.visit_type, e.show_status,
           count(b.billing_id) AS bills, coalesce(sum(b.amount_billed), 0) AS billed,
           coalesce(sum(b.amount_paid), 0) AS paid
    FROM stg_encounters e LEFT JOIN billing b ON b.encounter_id IN (
        SELECT r.encounter_id FROM encounters r
        WHERE r.patient_id = e.patient_id AND r.provider_id = e.provider_id AND r.visit_date = e.visit_date)
    GROUP BY ALL
),
findings AS (
    SELECT 'not_billed' AS finding, * FROM audited WHERE show_status = 'Show' AND bills = 0
    UNION ALL
    SELECT 'billed_repeatedly', * FROM audited WHERE bills > 1
    UNION ALL
    SELECT 'paid_without_attendance', * FROM audited WHERE show_status = 'No Show' AND paid > 0
)
SELECT encounter_id, patient_id, provider_id, visit_date, visit_type, show_status, finding, bills,
       CAST(billed AS DECIMAL(20,2)) AS amount_billed, CAST(paid AS DECIMAL(20,2)) AS amount_paid
FROM findings
