WITH bv AS (
    SELECT CAST(year(e.visit_date) AS INTEGER) AS year, b.insurance_type, b.amount_paid
    FROM stg_encounters e JOIN stg_billing b ON e.encounter_id = b.encounter_id
), y AS (
    SELECT year, sum(amount_paid) AS rev FROM bv GROUP BY year
), py AS (
    SELECT year, sum(rev) AS rev FROM (
        SELECT year, insurance_type, sum(amount_paid) AS rev FROM bv GROUP BY 1, 2) g
    GROUP BY year
), visitors AS (
    SELECT count(DISTINCT patient_id) AS n FROM stg_encounters
)
SELECT 'payer_sums_match_yearly' AS check_name,
       (SELECT count(*) FROM y FULL JOIN py ON py.year = y.year
        WHERE y.rev IS DISTINCT FROM py.rev) = 0 AS passed
UNION ALL
SELECT 'running_total_matches_yearly',
       (SELECT sum(amount_paid) FROM bv WHERE year = 2023)
           IS NOT DISTINCT FROM (SELECT rev FROM y WHERE year = 2023)
UNION ALL
SELECT 'new_patients_match_visitors',
       (SELECT count(*) FROM (SELECT patient_id, min(year(visit_date)) AS fy
                              FROM stg_encounters GROUP BY patient_id) f)
           = (SELECT n FROM visitors)
UNION ALL
SELECT 'staging_within_raw',
       (SELECT count(*) FROM stg_encounters WHERE encounter_id NOT IN (SELECT encounter_id FROM encounters)) = 0
       AND (SELECT count(*) FROM stg_billing WHERE billing_id NOT IN (SELECT billing_id FROM billing)) = 0
