WITH y AS (
    SELECT CAST(year(e.visit_date) AS INTEGER) AS year, count(*) AS n,
           sum(b.amount_paid) AS rev
    FROM stg_encounters e JOIN stg_billing b ON e.encounter_id = b.encounter_id
    GROUP BY 1
)
SELECT year, n AS total_encounters, CAST(rev AS DECIMAL(20,2)) AS total_revenue,
       CAST((2 * CAST(rev * 100 AS BIGINT) + 10 * n) // (20 * n) AS DOUBLE) / 10
           AS avg_revenue_per_encounter
FROM y ORDER BY year
