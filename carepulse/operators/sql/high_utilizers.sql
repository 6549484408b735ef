WITH c AS (
    SELECT e.patient_id, count(*) AS n
    FROM stg_encounters e JOIN stg_patients p ON p.patient_id = e.patient_id
    GROUP BY 1
), s AS (
    SELECT sum(n) AS sn, count(*) AS cnt, avg(n) AS mu, stddev_pop(n) AS sd FROM c
), o AS (
    SELECT c.patient_id, c.n FROM c CROSS JOIN s WHERE c.n > s.mu + 1.5 * s.sd
)
SELECT p.first_name || ' ' || p.last_name AS patient_name, p.insurance_type,
       o.n AS total_encounters, min(d.icd_code) AS primary_diagnosis,
       CAST((20 * any_value(s.sn) + any_value(s.cnt)) // (2 * any_value(s.cnt)) AS DOUBLE) / 10 AS clinic_avg,
       round(any_value(s.mu) + 1.5 * any_value(s.sd), 1) AS high_utilizer_threshold
FROM o
JOIN diagnoses d ON d.patient_id = o.patient_id
JOIN stg_patients p ON p.patient_id = o.patient_id
CROSS JOIN s
GROUP BY 1, 2, 3
ORDER BY total_encounters DESC
