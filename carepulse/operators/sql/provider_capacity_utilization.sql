WITH /* Counts every scheduled day on its own instead of splitting periods into months. */
clinic_days AS (
    SELECT CAST(day AS DATE) AS day
    FROM (SELECT unnest(generate_series(
              (SELECT date_trunc('month', min(visit_date)) FROM stg_encounters),
              (SELECT last_day(max(visit_date)) FROM stg_encounters), INTERVAL 1 DAY)) AS day)
    WHERE date_trunc('month', day) IN (SELECT date_trunc('month', visit_date) FROM stg_encounters)
),
scheduled AS (
    SELECT s.provider_id, date_trunc('month', d.day) AS month_start,
           sum(CAST(s.weekly_hours AS DECIMAL(20, 2))) AS hour_days
    FROM provider_schedules s
    JOIN clinic_days d ON d.day >= s.valid_from AND d.day <= coalesce(s.valid_to, DATE '9999-12-31')
    WHERE s.weekly_hours IS NOT NULL
    GROUP BY ALL
),
attended AS (
    SELECT provider_id, date_trunc('month', visit_date) AS month_start,
           coalesce(sum(duration_minutes), 0) AS minutes
    FROM stg_encounters
    WHERE show_status = 'Show'
    GROUP BY ALL
)
SELECT p.provider_id,
       p.first_name || ' ' || p.last_name AS provider_name,
       CAST(year(month_start) AS INTEGER) AS year,
       CAST(month(month_start) AS INTEGER) AS month,
       CAST(coalesce(minutes, 0) AS BIGINT) AS attended_minutes,
       -- Whole hundredths (and tenths) rounded half up; neither figure is negative.
       CAST(coalesce((CAST(hour_days * 200 AS HUGEINT) + 7) // 14, 0) AS DOUBLE) / 100 AS scheduled_hours,
       CASE WHEN hour_days > 0
            THEN CAST((coalesce(minutes, 0) * 70000 + CAST(hour_days * 300 AS HUGEINT))
                      // CAST(hour_days * 600 AS HUGEINT) AS DOUBLE) / 10
       END AS utilization_pct
FROM attended
FULL JOIN scheduled USING (provider_id, month_start)
JOIN providers p USING (provider_id)
