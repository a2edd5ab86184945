SELECT
    (ingestion_date - DATE '1970-01-01') * 100_000_000_000_000
        + 65_536 * row_number() OVER (
            PARTITION BY ingestion_date, md5(customer_id)[:4] ORDER BY customer_id
        )
        + ('0x' || md5(customer_id)[:4])::BIGINT AS customer_sk,
    cdc_operation, customer_id, cust_email, cust_phone, cust_address, cust_country, cust_city,
    hash_value, record_start_ts,
    coalesce((closed_at - INTERVAL 1 SECOND)::VARCHAR, record_end_ts) AS record_end_ts,
    (closed_at IS NULL)::INT AS active_flag,
    cust_first_name, cust_last_name
FROM customer_versions
