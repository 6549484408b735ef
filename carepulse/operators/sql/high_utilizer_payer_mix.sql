WITH c AS (
    SELECT e.patient_id, count(*) AS n
    FROM stg_encounters e JOIN stg_patients p ON p.patient_id = e.patient_id
    GROUP BY 1
), s AS (
    SELECT avg(n) AS mu, stddev_pop(n) AS sd FROM c
), o AS (
    SELECT c.patient_id, c.n FROM c CROSS JOIN s WHERE c.n > s.mu + 1.5 * s.sd
), h AS (
    SELECT DISTINCT p.first_name || ' ' || p.last_name AS patient_name, p.insurance_type, o.n
    FROM o
    JOIN diagnoses d ON d.patient_id = o.patient_id
    JOIN stg_patients p ON p.patient_id = o.patient_id
), g AS (
    SELECT insurance_type, count(*) AS n FROM h GROUP BY 1
), t AS (
    SELECT sum(n) AS tot FROM g
)
SELECT g.insurance_type, g.n AS utilizer_rows,
       CAST((2000 * g.n + t.tot) // (2 * t.tot) AS DOUBLE) / 10 AS pct_of_utilizers
FROM g CROSS JOIN t
