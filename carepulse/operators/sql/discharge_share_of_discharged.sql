WITH g AS (
    SELECT discharge_reason, count(*) AS n FROM patients
    WHERE discharge_reason IS NOT NULL GROUP BY 1
), t AS (
    SELECT count(*) AS tot FROM patients WHERE discharge_reason IS NOT NULL
)
SELECT g.discharge_reason, g.n AS patient_count,
       CAST((2000 * g.n + t.tot) // (2 * t.tot) AS DOUBLE) / 10 AS pct_of_discharged
FROM g CROSS JOIN t
