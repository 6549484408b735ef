WITH timed AS (
    SELECT *, median(duration_minutes) OVER (PARTITION BY visit_type) AS usual_minutes
    FROM stg_encounters WHERE duration_minutes IS NOT NULL
), counted AS (
    SELECT *, duration_minutes * 2 < usual_minutes OR duration_minutes > usual_minutes * 2 AS far,
           count(*) FILTER (far) OVER (PARTITION BY provider_id) AS provider_outliers,
           count(*) OVER (PARTITION BY provider_id) AS provider_visits
    FROM timed
)
SELECT encounter_id, provider_id, visit_date, visit_type, duration_minutes,
       usual_minutes, provider_outliers, provider_visits
FROM counted WHERE far
