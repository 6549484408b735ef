WITH m AS (
    SELECT CAST(month(e.visit_date) AS INTEGER) AS month, sum(b.amount_paid) AS rev
    FROM stg_encounters e JOIN stg_billing b ON e.encounter_id = b.encounter_id
    WHERE year(e.visit_date) = 2023
    GROUP BY 1
)
SELECT month, CAST(rev AS DECIMAL(20,2)) AS total_revenue,
       CAST(sum(rev) OVER (ORDER BY month) AS DECIMAL(20,2)) AS running_total
FROM m ORDER BY month
