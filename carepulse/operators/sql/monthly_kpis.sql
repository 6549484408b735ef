WITH be AS (
    SELECT encounter_id, count(*) AS nb, sum(amount_paid) AS rev
    FROM stg_billing GROUP BY encounter_id
), m AS (
    SELECT CAST(year(e.visit_date) AS INTEGER) AS year,
           CAST(month(e.visit_date) AS INTEGER) AS month,
           count(*) AS n,
           count(*) FILTER (WHERE e.show_status = 'No Show') AS ns,
           count(DISTINCT e.patient_id) AS ap,
           coalesce(sum(be.nb), 0) AS bv,
           coalesce(sum(be.rev), 0) AS rev
    FROM stg_encounters e LEFT JOIN be ON be.encounter_id = e.encounter_id
    GROUP BY 1, 2
)
SELECT year, month, n AS encounters,
       CAST((2000 * ns + n) // (2 * n) AS DOUBLE) / 10 AS no_show_rate,
       ap AS active_patients, CAST(bv AS BIGINT) AS billed_visits,
       CAST(rev AS DECIMAL(20,2)) AS revenue
FROM m ORDER BY year, month
