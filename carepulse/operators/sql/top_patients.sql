WITH g AS (
    SELECT p.first_name || ' ' || p.last_name AS patient_name, p.insurance_type, count(*) AS n,
           sum(b.amount_paid) AS rev, count(*) FILTER (WHERE e.show_status = 'No Show') AS ns
    FROM stg_encounters e
    JOIN stg_billing b ON e.encounter_id = b.encounter_id
    JOIN stg_patients p ON p.patient_id = e.patient_id
    GROUP BY 1, 2
)
SELECT patient_name, insurance_type, n AS total_encounters, CAST(rev AS DECIMAL(20,2)) AS total_revenue,
       CAST((2000 * ns + n) // (2 * n) AS DOUBLE) / 10 AS no_show_rate
FROM g
ORDER BY total_encounters DESC, patient_name ASC NULLS LAST, insurance_type ASC NULLS LAST
LIMIT 10
