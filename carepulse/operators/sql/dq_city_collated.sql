WITH s AS (
    SELECT city, CASE WHEN city IS NOT NULL THEN strip_accents(lower(city)) END AS k, count(*) AS n
    FROM patients GROUP BY city
)
SELECT min(city) AS city, count(*) AS spellings, sum(n) AS patient_count
FROM s GROUP BY k
