SELECT
    customer_id, record_start_ts, cdc_operation,
    cust_email, cust_phone, cust_address, cust_city, cust_country,
    count(*) OVER (PARTITION BY customer_id) AS active_versions
FROM customer_versions
WHERE closed_at IS NULL
