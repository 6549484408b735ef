WITH g AS (
    SELECT city, insurance_type, count(*) AS n FROM stg_patients GROUP BY 1, 2
), t AS (
    SELECT city, count(*) AS tot FROM stg_patients GROUP BY 1
)
SELECT g.city, g.insurance_type, g.n AS patient_count,
       CAST((2000 * g.n + t.tot) // (2 * t.tot) AS DOUBLE) / 10 AS pct_of_city
FROM g JOIN t ON t.city IS NOT DISTINCT FROM g.city
