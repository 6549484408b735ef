WITH bv AS (
    SELECT e.patient_id, b.amount_paid
    FROM stg_encounters e JOIN stg_billing b ON e.encounter_id = b.encounter_id
), c AS (
    SELECT d.icd_code, count(DISTINCT d.patient_id) AS pc, sum(bv.amount_paid) AS rev, count(*) AS n
    FROM diagnoses d JOIN bv ON d.patient_id = bv.patient_id
    GROUP BY d.icd_code
)
SELECT icd_code, pc AS patient_count, CAST(rev AS DECIMAL(20,2)) AS total_revenue,
       CAST((2 * CAST(rev * 100 AS BIGINT) + 10 * n) // (20 * n) AS DOUBLE) / 10
           AS avg_revenue_per_encounter
FROM c ORDER BY total_revenue DESC
