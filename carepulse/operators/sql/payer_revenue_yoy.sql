WITH r AS (
    SELECT CAST(year(e.visit_date) AS INTEGER) AS year, b.insurance_type,
           sum(b.amount_paid) AS rev, CAST(sum(b.amount_paid) * 100 AS BIGINT) AS cents
    FROM stg_encounters e JOIN stg_billing b ON e.encounter_id = b.encounter_id
    GROUP BY 1, 2
)
SELECT c.year, c.insurance_type, CAST(c.rev AS DECIMAL(20,2)) AS total_revenue,
       CAST(p.rev AS DECIMAL(20,2)) AS previous_revenue,
       CAST(c.rev - p.rev AS DECIMAL(21,2)) AS revenue_change,
       CASE WHEN p.cents IS NULL OR p.cents = 0 THEN NULL
            ELSE sign(c.cents - p.cents) * sign(p.cents)
                 * CAST((2000 * abs(c.cents - p.cents) + abs(p.cents)) // (2 * abs(p.cents)) AS DOUBLE) / 10
       END AS revenue_change_pct
FROM r c LEFT JOIN r p
  ON p.year = c.year - 1 AND p.insurance_type IS NOT DISTINCT FROM c.insurance_type
