WITH g AS (
    SELECT CAST(year(e.visit_date) AS INTEGER) AS year, b.insurance_type, count(*) AS n,
           count(*) FILTER (WHERE b.payment_status = 'Denied') AS d,
           coalesce(sum(b.amount_billed) FILTER (WHERE b.payment_status = 'Denied'), 0) AS amt
    FROM stg_encounters e JOIN stg_billing b ON e.encounter_id = b.encounter_id
    GROUP BY 1, 2
)
SELECT year, insurance_type, n AS billed_visits, d AS denied_bills,
       CAST((2000 * d + n) // (2 * n) AS DOUBLE) / 10 AS denial_rate,
       CAST(amt AS DECIMAL(20,2)) AS denied_amount_billed
FROM g
