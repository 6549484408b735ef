WITH g AS (
    SELECT p.first_name || ' ' || p.last_name AS provider_name, p.role, count(*) AS n,
           sum(b.amount_paid) AS rev, count(*) FILTER (WHERE e.show_status = 'No Show') AS ns
    FROM stg_encounters e
    JOIN stg_billing b ON e.encounter_id = b.encounter_id
    JOIN providers p ON p.provider_id = e.provider_id
    WHERE year(e.visit_date) = 2023
    GROUP BY 1, 2
)
SELECT provider_name, role, n AS total_encounters, CAST(rev AS DECIMAL(20,2)) AS total_revenue,
       CAST((2 * CAST(rev * 100 AS BIGINT) + n) // (2 * n) AS DOUBLE) / 100 AS revenue_per_encounter,
       CAST((2000 * ns + n) // (2 * n) AS DOUBLE) / 10 AS no_show_rate
FROM g ORDER BY total_revenue DESC
