WITH /* Takes each day's risk set by comparing it with every stay, not by running sums. */
stays AS (
    SELECT insurance_type, discharge_reason,
           coalesce(discharge_date < DATE '2024-07-01', false) AS discharged,
           CASE WHEN discharge_date < DATE '2024-07-01' THEN discharge_date ELSE DATE '2024-07-01' END
               - intake_date AS day
    FROM patients
    WHERE intake_date < DATE '2024-07-01'
      AND (discharge_date >= intake_date OR (discharge_date IS NULL AND discharge_reason IS NULL))
),
days AS (
    SELECT d.insurance_type, d.day, count(*) AS at_risk,
           count(*) FILTER (WHERE s.discharged AND s.day = d.day) AS discharged
    FROM (SELECT DISTINCT insurance_type, day FROM stays WHERE discharged) d
    JOIN stays s ON s.insurance_type IS NOT DISTINCT FROM d.insurance_type AND s.day >= d.day
    GROUP BY ALL
),
remaining AS (
    SELECT d.insurance_type, d.day, d.at_risk,
           coalesce(product(1 - e.discharged / e.at_risk), 1) AS remaining
    FROM days d
    LEFT JOIN days e ON e.insurance_type IS NOT DISTINCT FROM d.insurance_type AND e.day < d.day
    GROUP BY ALL
),
events AS (
    SELECT insurance_type, discharge_reason, day, count(*) AS discharges
    FROM stays WHERE discharged GROUP BY ALL
)
SELECT e.insurance_type, e.discharge_reason, CAST(e.day AS INTEGER) AS day, r.at_risk, e.discharges,
       100 * sum(r.remaining * e.discharges / r.at_risk)
           OVER (PARTITION BY e.insurance_type, e.discharge_reason ORDER BY e.day) AS cumulative_pct
FROM events e
JOIN remaining r ON r.insurance_type IS NOT DISTINCT FROM e.insurance_type AND r.day = e.day
