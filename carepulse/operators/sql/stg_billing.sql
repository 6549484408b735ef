SELECT * FROM stg_billing
