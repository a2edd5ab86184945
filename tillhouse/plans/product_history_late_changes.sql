WITH changes AS (
    SELECT * FROM product_records
    WHERE productid IS NOT NULL AND op IN ('I', 'U', 'D')
    QUALIFY seq = max(seq) OVER (PARTITION BY productid, updated_at)
), ended AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY productid ORDER BY updated_at) AS closed_at
    FROM changes
)
SELECT
    productid AS product_id,
    (row_number() OVER (PARTITION BY productid ORDER BY updated_at))::INT AS version_no,
    productname AS product_name,
    productcategory AS product_category,
    cents_price::DOUBLE AS product_price,
    updated_at AS record_start_ts,
    strftime(coalesce(closed_at - INTERVAL 1 SECOND, '9999-12-31'), '%Y-%m-%d %H:%M:%S.%f')
        AS record_end_ts,
    (closed_at IS NULL)::INT AS active_flag
FROM ended
WHERE op <> 'D'
