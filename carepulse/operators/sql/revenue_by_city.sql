WITH c AS (
    SELECT p.city, count(DISTINCT e.patient_id) AS pc, sum(b.amount_paid) AS rev, count(*) AS n
    FROM stg_encounters e
    JOIN stg_billing b ON e.encounter_id = b.encounter_id
    JOIN stg_patients p ON p.patient_id = e.patient_id
    GROUP BY p.city
)
SELECT city, pc AS patient_count, CAST(rev AS DECIMAL(20,2)) AS total_revenue,
       CAST((2 * CAST(rev * 100 AS BIGINT) + 10 * n) // (20 * n) AS DOUBLE) / 10
           AS avg_revenue_per_encounter
FROM c ORDER BY avg_revenue_per_encounter DESC
