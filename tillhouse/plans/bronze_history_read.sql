SELECT
    seq,
    nullif(COLUMNS('^(customerid|name|email|phone|address|city|state|zipcode|country)$'), ''),
    signup_date,
    nullif(op, '') AS op,
    created_at, updated_at,
    nullif(batch_id, '') AS batch_id,
    nullif(source, '') AS source,
    process_date
FROM bronze_customers
