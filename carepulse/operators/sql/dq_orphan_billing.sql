SELECT b.billing_id, b.encounter_id, b.insurance_type, b.amount_billed, b.amount_paid
FROM billing b
WHERE NOT EXISTS (SELECT 1 FROM encounters e WHERE e.encounter_id = b.encounter_id)
