SELECT DISTINCT city AS city_standardized FROM stg_patients ORDER BY city_standardized
