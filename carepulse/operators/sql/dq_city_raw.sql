SELECT DISTINCT city FROM patients ORDER BY city
