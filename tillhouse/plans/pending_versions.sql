-- The versions that pending prices and edits add, without surrogate keys. An empty id lands as null.
WITH last_load AS (
    SELECT max(process_date) AS day FROM feed_rows WHERE table_name IN ('customers', 'products')
), requested AS (
    SELECT 'dim_product' AS table_name, productid AS record_id, updated_at, change_id AS request,
        greatest(updated_at::DATE, day) AS closed,
        closed + (7 - (isodow(closed) + 1) % 7)::INT AS load_day, price AS product_price
    FROM reprice_feed, last_load
    UNION ALL BY NAME
    SELECT 'dim_customer' AS table_name, customerid AS record_id, updated_at, edit_id AS request,
        greatest(updated_at::DATE, day) + 1 AS load_day, email, phone, address, city
    FROM profile_patch_feed, last_load
), winners AS (
    SELECT *, load_day + INTERVAL 2 HOUR AS record_start_ts FROM requested WHERE record_id <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY table_name, record_id, load_day ORDER BY updated_at DESC, request DESC
    )
)
SELECT
    table_name, record_id, record_start_ts,
    coalesce((lead(record_start_ts) OVER history - INTERVAL 1 SECOND)::VARCHAR, '9999-12-31 00:00:00')
        AS record_end_ts,
    (lead(record_start_ts) OVER history IS NULL)::INT AS active_flag,
    product_price,
    nullif(email, '') AS cust_email,
    nullif(phone, '') AS cust_phone,
    nullif(address, '') AS cust_address,
    nullif(city, '') AS cust_city
FROM winners
WINDOW history AS (PARTITION BY table_name, record_id ORDER BY load_day)
