WITH g AS (
    SELECT CAST(year(e.visit_date) AS INTEGER) AS year, b.insurance_type, count(*) AS n,
           sum(b.amount_paid) AS rev
    FROM stg_encounters e JOIN stg_billing b ON e.encounter_id = b.encounter_id
    GROUP BY 1, 2
)
SELECT year, insurance_type, n AS billed_visits, CAST(rev AS DECIMAL(20,2)) AS total_revenue,
       CAST((2 * CAST(rev * 100 AS BIGINT) + n) // (2 * n) AS DOUBLE) / 100 AS revenue_per_visit
FROM g
