WITH changes AS (
    SELECT * FROM bronze_customers
    WHERE customerid IS NOT NULL AND op IN ('I', 'U', 'D')
    QUALIFY row_number() OVER (PARTITION BY customerid, updated_at ORDER BY seq DESC) = 1
), ended AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY customerid ORDER BY updated_at) AS closed_at
    FROM changes
)
SELECT
    customerid AS customer_id,
    updated_at AS record_start_ts,
    strftime(coalesce(closed_at - INTERVAL 1 SECOND, '9999-12-31'), '%Y-%m-%d %H:%M:%S.%f')
        AS record_end_ts,
    (closed_at IS NULL)::INT AS active_flag,
    email AS cust_email,
    phone AS cust_phone,
    address AS cust_address,
    city AS cust_city,
    country AS cust_country
FROM ended
WHERE op <> 'D'
