WITH spelled AS (
    SELECT
        *,
        trim(regexp_replace(split_part(price::VARCHAR, 'e', 1), '[-.]', '', 'g'), '0') AS digits,
        CASE
            WHEN price = 0 OR (abs(price) >= 0.001 AND abs(price) < 1e7) THEN price::VARCHAR
            ELSE if(price < 0, '-', '') || digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0')
                || 'E' || floor(log10(abs(price)))::INT
        END AS price_text
    FROM bronze_products
)
SELECT
    seq,
    nullif(productid, '') AS product_id,
    nullif(productname, '') AS product_name,
    nullif(brandname, '') AS brand_name,
    nullif(productdescription, '') AS product_description,
    round(price::VARCHAR::DECIMAL(24, 10), 2)::DECIMAL(18, 2)::DOUBLE AS product_price,
    nullif(productcategory, '') AS product_category,
    nullif(op, '') AS cdc_operation,
    created_at, updated_at,
    nullif(batch_id, '') AS batch_id,
    nullif(source, '') AS source,
    sha256(concat(productname, brandname, productdescription, productcategory, price_text))
        AS hash_value,
    process_date + INTERVAL 2 HOUR AS record_start_ts,
    '9999-12-31 00:00:00' AS record_end_ts,
    process_date AS ingestion_date,
    1 AS active_flag
FROM spelled
