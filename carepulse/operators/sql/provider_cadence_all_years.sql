WITH e AS (
    SELECT provider_id, CAST(year(visit_date) AS INTEGER) AS year, visit_date FROM stg_encounters
    WHERE provider_id IN (SELECT provider_id FROM providers)
), g AS (
    SELECT provider_id, year,
           date_diff('day', visit_date,
                     lead(visit_date) OVER (PARTITION BY provider_id, year ORDER BY visit_date)) AS gap
    FROM e
), n AS (
    SELECT g.year, p.first_name || ' ' || p.last_name AS provider_name,
           sum(g.gap) AS s, count(g.gap) AS c
    FROM g JOIN providers p ON p.provider_id = g.provider_id
    WHERE g.gap IS NOT NULL
    GROUP BY 1, 2
)
SELECT year, provider_name, CAST((20 * s + c) // (2 * c) AS DOUBLE) / 10 AS avg_days_between_visits
FROM n
