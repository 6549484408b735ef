SELECT e.*, b.billing_id, b.insurance_type AS payer, b.amount_billed, b.amount_paid, b.payment_status,
       CAST(b.billing_id IS NOT DISTINCT FROM min(b.billing_id) OVER (PARTITION BY e.encounter_id) AS INTEGER)
           AS visit_count
FROM stg_encounters e LEFT JOIN stg_billing b USING (encounter_id)
