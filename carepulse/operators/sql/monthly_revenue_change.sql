WITH revenue AS (
    SELECT CAST(month(visit_date) AS INTEGER) AS month,
           CAST(sum(amount_paid) AS DECIMAL(20,2)) AS paid
    FROM stg_encounters JOIN stg_billing USING (encounter_id)
    WHERE visit_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
    GROUP BY ALL
)
SELECT this.month, this.paid AS total_revenue,
       CAST(this.paid - earlier.paid AS DECIMAL(21,2)) AS monthly_change,
       CASE WHEN this.paid > earlier.paid THEN 'Increase'
            WHEN this.paid < earlier.paid THEN 'Decrease'
            ELSE 'No Change' END AS trend
FROM revenue this ASOF LEFT JOIN revenue earlier ON this.month > earlier.month
ORDER BY this.month
