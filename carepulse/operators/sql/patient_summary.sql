WITH v AS (
    SELECT patient_id, min(visit_date) AS fv, max(visit_date) AS lv, count(*) AS n,
           count(*) FILTER (WHERE show_status = 'No Show') AS ns
    FROM stg_encounters GROUP BY 1
), bv AS (
    SELECT e.patient_id, count(*) AS nb, sum(b.amount_paid) AS rev
    FROM stg_encounters e JOIN stg_billing b ON e.encounter_id = b.encounter_id
    GROUP BY 1
), dx AS (
    SELECT patient_id, count(DISTINCT icd_code) AS nd FROM diagnoses GROUP BY 1
)
SELECT p.patient_id, p.first_name || ' ' || p.last_name AS patient_name, p.insurance_type, p.city,
       v.fv AS first_visit, v.lv AS last_visit,
       coalesce(v.n, 0) AS total_encounters, coalesce(v.ns, 0) AS no_shows,
       coalesce(bv.nb, 0) AS billed_visits,
       CAST(coalesce(bv.rev, 0) AS DECIMAL(20,2)) AS total_revenue,
       coalesce(dx.nd, 0) AS diagnosis_codes
FROM stg_patients p
LEFT JOIN v ON v.patient_id = p.patient_id
LEFT JOIN bv ON bv.patient_id = p.patient_id
LEFT JOIN dx ON dx.patient_id = p.patient_id
