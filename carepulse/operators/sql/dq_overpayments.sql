SELECT billing_id, encounter_id, insurance_type, amount_billed, amount_paid,
       CAST(amount_paid - amount_billed AS DECIMAL(11,2)) AS overpayment_amount
FROM billing WHERE amount_paid > amount_billed
