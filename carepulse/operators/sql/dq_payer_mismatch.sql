SELECT b.billing_id, b.encounter_id, e.patient_id, b.insurance_type AS bill_insurance_type,
       p.insurance_type AS patient_insurance_type
FROM billing b
JOIN (SELECT DISTINCT encounter_id, patient_id FROM encounters) e ON e.encounter_id = b.encounter_id
JOIN patients p ON p.patient_id = e.patient_id
WHERE b.insurance_type IS NOT NULL AND p.insurance_type IS NOT NULL
  AND b.insurance_type <> p.insurance_type
