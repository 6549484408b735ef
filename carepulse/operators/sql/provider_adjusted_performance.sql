WITH cases AS (
    SELECT year(e.visit_date) AS year, e.provider_id, b.amount_paid,
           CASE WHEN e.show_status = 'No Show' THEN 1 ELSE 0 END AS no_show,
           avg(CASE WHEN e.show_status = 'No Show' THEN 1 ELSE 0 END) OVER alike AS usual_no_show,
           avg(b.amount_paid) OVER alike AS usual_paid
    FROM stg_encounters e
    JOIN stg_billing b USING (encounter_id)
    JOIN patients p USING (patient_id)
    WINDOW alike AS (PARTITION BY year(e.visit_date), b.insurance_type, e.visit_type, p.referral_source)
)
SELECT CAST(year AS INTEGER) AS year, provider_id,
       any_value(p.first_name || ' ' || p.last_name) AS provider_name,
       count(*) AS billed_visits,
       CAST(sum(no_show) AS BIGINT) AS no_shows,
       sum(usual_no_show) AS expected_no_shows,
       CASE WHEN sum(usual_no_show) > 0 THEN sum(no_show) / sum(usual_no_show) END AS no_show_ratio,
       CAST(sum(amount_paid) AS DECIMAL(20, 2)) AS total_revenue,
       sum(usual_paid) AS expected_revenue,
       CASE WHEN sum(usual_paid) > 0 THEN CAST(sum(amount_paid) AS DOUBLE) / sum(usual_paid) END AS revenue_ratio
FROM cases
LEFT JOIN providers p USING (provider_id)
GROUP BY year, provider_id
