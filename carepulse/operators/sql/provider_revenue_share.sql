WITH g AS (
    SELECT p.first_name || ' ' || p.last_name AS provider_name, p.role,
           sum(b.amount_paid) AS rev, CAST(sum(b.amount_paid) * 100 AS BIGINT) AS cents
    FROM stg_encounters e
    JOIN stg_billing b ON e.encounter_id = b.encounter_id
    JOIN providers p ON p.provider_id = e.provider_id
    WHERE year(e.visit_date) = 2023
    GROUP BY 1, 2
), t AS (
    SELECT sum(cents) AS tot FROM g
)
SELECT g.provider_name, g.role, CAST(g.rev AS DECIMAL(20,2)) AS total_revenue,
       CASE WHEN t.tot = 0 THEN NULL
            ELSE CAST((2000 * g.cents + t.tot) // (2 * t.tot) AS DOUBLE) / 10 END AS revenue_share_pct,
       CAST(1 + (SELECT count(*) FROM g g2 WHERE g2.cents > g.cents) AS INTEGER) AS revenue_rank,
       CASE WHEN t.tot = 0 THEN NULL
            ELSE CAST((2000 * (SELECT sum(g3.cents) FROM g g3 WHERE g3.cents >= g.cents) + t.tot)
                      // (2 * t.tot) AS DOUBLE) / 10 END AS cumulative_share_pct
FROM g CROSS JOIN t
