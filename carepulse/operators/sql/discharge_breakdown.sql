WITH g AS (
    SELECT discharge_reason, count(*) AS n FROM stg_patients GROUP BY 1
), t AS (
    SELECT count(*) AS tot FROM stg_patients
)
SELECT coalesce(g.discharge_reason, 'Still Active') AS discharge_status, g.n AS patient_count,
       CAST((2000 * g.n + t.tot) // (2 * t.tot) AS DOUBLE) / 10 AS pct_of_total
FROM g CROSS JOIN t
ORDER BY patient_count DESC
