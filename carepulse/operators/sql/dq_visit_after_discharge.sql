SELECT p.first_name || ' ' || p.last_name AS patient_name, e.encounter_id, e.visit_date,
       p.discharge_date, p.discharge_reason
FROM encounters e JOIN patients p ON p.patient_id = e.patient_id
WHERE e.visit_date > p.discharge_date
