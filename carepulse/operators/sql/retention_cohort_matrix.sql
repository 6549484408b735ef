WITH a AS (
    SELECT DISTINCT e.patient_id, CAST(year(e.visit_date) AS INTEGER) AS yr
    FROM stg_encounters e JOIN stg_patients p ON p.patient_id = e.patient_id
), f AS (
    SELECT patient_id, min(yr) AS fy FROM a GROUP BY patient_id
), sz AS (
    SELECT fy, count(*) AS cs FROM f GROUP BY fy
), cell AS (
    SELECT f.fy, a.yr, count(*) AS ap
    FROM a JOIN f ON f.patient_id = a.patient_id
    GROUP BY 1, 2
)
SELECT cell.fy AS cohort_year, cell.yr AS active_year, sz.cs AS cohort_size, cell.ap AS active_patients,
       CAST((2000 * cell.ap + sz.cs) // (2 * sz.cs) AS DOUBLE) / 10 AS pct_of_cohort
FROM cell JOIN sz ON sz.fy = cell.fy
ORDER BY 1, 2
