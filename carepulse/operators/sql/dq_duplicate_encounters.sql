SELECT patient_id, provider_id, visit_date, count(*) AS occurrence_count
FROM encounters GROUP BY patient_id, provider_id, visit_date HAVING count(*) > 1
