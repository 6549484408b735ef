WITH g AS (
    SELECT p.insurance_type, count(*) FILTER (WHERE e.show_status = 'No Show') AS ns, count(*) AS n,
           count(DISTINCT e.patient_id) AS pc
    FROM stg_encounters e JOIN stg_patients p ON p.patient_id = e.patient_id
    GROUP BY 1
)
SELECT insurance_type, CAST((2000 * ns + n) // (2 * n) AS DOUBLE) / 10 AS no_show_rate,
       pc AS total_patients, n AS total_visits
FROM g
