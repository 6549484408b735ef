SELECT CAST(year(e.visit_date) AS INTEGER) AS year, CAST(month(e.visit_date) AS INTEGER) AS month,
       p.first_name || ' ' || p.last_name AS provider_name, p.role,
       count(*) AS visits,
       count(*) FILTER (WHERE e.show_status = 'Show') AS attended_visits,
       CAST(coalesce(sum(e.duration_minutes) FILTER (WHERE e.show_status = 'Show'), 0) AS BIGINT)
           AS attended_minutes,
       count(*) FILTER (WHERE e.duration_minutes < 15 OR e.duration_minutes > 180)
           AS implausible_durations
FROM stg_encounters e JOIN providers p ON p.provider_id = e.provider_id
GROUP BY 1, 2, 3, 4
