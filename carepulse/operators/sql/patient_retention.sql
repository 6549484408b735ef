WITH patient AS (
    SELECT list_sort(list(DISTINCT CAST(year(visit_date) AS INTEGER))) AS years
    FROM stg_encounters SEMI JOIN stg_patients USING (patient_id)
    GROUP BY patient_id
), active AS (
    SELECT unnest(years) AS year, unnest(range(len(years))) > 0 AS returned FROM patient
)
SELECT year, count(*) FILTER (NOT returned) AS new_patients,
       count(*) FILTER (returned) AS returning_patients,
       CAST((2000 * count(*) FILTER (returned) + count(*)) // (2 * count(*)) AS DOUBLE) / 10
           AS retention_rate
FROM active GROUP BY year ORDER BY year
