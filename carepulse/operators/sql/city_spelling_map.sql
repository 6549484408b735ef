WITH c AS (
    SELECT city AS city_raw, upper(trim(replace(city, '  ', ' '), ' ')) AS city_standardized,
           count(*) AS patient_count
    FROM patients WHERE city IS NOT NULL GROUP BY 1, 2
)
SELECT city_raw, city_standardized, patient_count, city_standardized <> city_raw AS changed,
       row_number() OVER (PARTITION BY city_standardized
                          ORDER BY patient_count DESC, city_raw) = 1 AS canonical
FROM c
