SELECT encounter_id, patient_id, visit_date, visit_type FROM encounters WHERE provider_id IS NULL
