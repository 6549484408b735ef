WITH m AS (
    SELECT CAST(year(e.visit_date) AS INTEGER) AS year,
           CAST(month(e.visit_date) AS INTEGER) AS month, sum(b.amount_paid) AS rev
    FROM stg_encounters e JOIN stg_billing b ON e.encounter_id = b.encounter_id
    GROUP BY 1, 2
), c AS (
    SELECT year, month, rev,
           sum(rev) OVER (PARTITION BY year ORDER BY month) AS run,
           rev - lag(rev) OVER (PARTITION BY year ORDER BY month) AS chg
    FROM m
)
SELECT year, month, CAST(rev AS DECIMAL(20,2)) AS total_revenue,
       CAST(run AS DECIMAL(20,2)) AS running_total,
       CAST(chg AS DECIMAL(21,2)) AS monthly_change,
       CASE WHEN chg > 0 THEN 'Increase' WHEN chg < 0 THEN 'Decrease' ELSE 'No Change' END AS trend
FROM c ORDER BY year, month
