SELECT b.billing_id, b.encounter_id, b.insurance_type, b.amount_billed, b.amount_paid,
       b.payment_status, CAST(b.recorded_at AS TIMESTAMP) AS recorded_at,
       CASE WHEN b.amount_paid IS NULL OR b.amount_billed IS NULL
                 OR b.amount_paid > b.amount_billed THEN 'amount_invalid'
            ELSE 'orphan' END AS reject_reason
FROM billing b
WHERE b.billing_id NOT IN (SELECT billing_id FROM stg_billing)
