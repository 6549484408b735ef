WITH y AS (
    SELECT CAST(year(e.visit_date) AS INTEGER) AS year, count(*) AS n,
           CAST(sum(b.amount_paid) * 100 AS BIGINT) AS cents, sum(b.amount_paid) AS rev
    FROM stg_encounters e JOIN stg_billing b ON e.encounter_id = b.encounter_id
    GROUP BY 1
)
SELECT c.year, c.n AS total_encounters, CAST(c.rev AS DECIMAL(20,2)) AS total_revenue,
       CASE WHEN p.n IS NULL OR p.n = 0 THEN NULL
            ELSE sign(c.n - p.n) * CAST((2000 * abs(c.n - p.n) + p.n) // (2 * p.n) AS DOUBLE) / 10
       END AS encounter_change_pct,
       CASE WHEN p.cents IS NULL OR p.cents = 0 THEN NULL
            ELSE sign(c.cents - p.cents) * sign(p.cents)
                 * CAST((2000 * abs(c.cents - p.cents) + abs(p.cents)) // (2 * abs(p.cents)) AS DOUBLE) / 10
       END AS revenue_change_pct
FROM y c LEFT JOIN y p ON p.year = c.year - 1
ORDER BY c.year
