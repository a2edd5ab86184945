SELECT
    (ingestion_date - DATE '1970-01-01') * 100_000_000_000_000
        + 65_536 * row_number() OVER (
            PARTITION BY ingestion_date, md5(product_id)[:4] ORDER BY product_id
        )
        + ('0x' || md5(product_id)[:4])::BIGINT AS product_sk,
    cdc_operation, product_id, product_name, brand_name, product_description, product_price,
    product_category, hash_value, record_start_ts,
    coalesce((closed_at - INTERVAL 1 SECOND)::VARCHAR, record_end_ts) AS record_end_ts,
    (closed_at IS NULL)::INT AS active_flag
FROM product_versions
