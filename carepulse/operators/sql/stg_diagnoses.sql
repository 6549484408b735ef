WITH squeezed AS (
    SELECT patient_id,
           translate(regexp_replace(icd_code, '[\s\x{0B}\x{85}\p{Z}]', '', 'g'),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code
    FROM diagnoses
    WHERE patient_id IN (SELECT patient_id FROM patients)
),
dotted AS (
    SELECT patient_id,
           CASE WHEN length(code) > 3 AND NOT contains(code, '.') THEN code[1:3] || '.' || code[4:]
                ELSE code END AS icd_code
    FROM squeezed
)
SELECT DISTINCT patient_id, icd_code
FROM dotted
WHERE regexp_full_match(icd_code, '[A-Z][0-9][0-9A-Z](\.[0-9A-Z]{1,4})?')
