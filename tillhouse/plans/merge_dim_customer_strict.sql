WITH winners AS (
    SELECT *, if(op = 'D', NULL, [name, email, phone, address, city, country]) AS tracked
    FROM bronze_customers
    WHERE customerid IS NOT NULL AND op IN ('I', 'U', 'D')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customerid, process_date ORDER BY updated_at DESC, seq DESC
    )
), on_time AS (
    SELECT * FROM winners
    WHERE NOT EXISTS (
        SELECT 1 FROM winners AS earlier
        WHERE earlier.customerid = winners.customerid
            AND earlier.process_date < winners.process_date
            AND earlier.updated_at >= winners.updated_at
    )
), effective AS (
    SELECT * FROM on_time
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customerid ORDER BY updated_at)
), ended AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY customerid ORDER BY updated_at) AS closed_at
    FROM effective
)
SELECT
    (process_date - DATE '1970-01-01') * 100_000_000_000_000
        + 65_536 * row_number() OVER (
            PARTITION BY process_date, md5(customerid)[:4] ORDER BY customerid
        )
        + ('0x' || md5(customerid)[:4])::BIGINT AS customer_sk,
    customerid AS customer_id,
    name AS cust_name,
    email AS cust_email,
    phone AS cust_phone,
    address AS cust_address,
    city AS cust_city,
    country AS cust_country,
    updated_at AS record_start_ts,
    strftime(coalesce(closed_at - INTERVAL 1 SECOND, '9999-12-31'), '%Y-%m-%d %H:%M:%S.%f')
        AS record_end_ts,
    (closed_at IS NULL)::INT AS active_flag
FROM ended
WHERE op <> 'D'
