WITH patient AS (
    SELECT count(*) AS visits, count(*) FILTER (show_status = 'No Show') AS missed,
           DATE '2024-07-01' - max(visit_date) AS days_away
    FROM stg_encounters SEMI JOIN stg_patients USING (patient_id)
    GROUP BY patient_id
), graded AS (
    -- The tier is the most thresholds passed on either scale; the rate is in tenths of a percent.
    SELECT greatest(list_sum([CAST(tenths > t AS INTEGER) FOR t IN [150, 300]]),
                    list_sum([CAST(days_away > d AS INTEGER) FOR d IN [300, 500]])) AS tier
    FROM (SELECT days_away, (2000 * missed + visits) // (2 * visits) AS tenths FROM patient)
)
SELECT ['Low Risk', 'Medium Risk', 'High Risk'][CAST(1 + tier AS BIGINT)] AS risk_classification,
       count(*) AS patient_count,
       CAST((2000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()) AS DOUBLE) / 10
           AS pct_of_patients
FROM graded GROUP BY tier
