WITH images AS (
    SELECT DISTINCT
        customerid, seq, updated_at,
        [name, email, phone, address, city, state, zipcode, country] AS profile,
        concat(phone, address, country, city, name) AS hashed
    FROM bronze_customers
    WHERE customerid IS NOT NULL AND op IN ('I', 'U')
), pairs AS (
    SELECT
        *,
        lag(profile) OVER history AS earlier,
        hashed <> lag(hashed) OVER history AS hash_changed
    FROM images
    WINDOW history AS (PARTITION BY customerid ORDER BY updated_at, seq)
)
SELECT
    customerid AS customer_id,
    seq,
    updated_at AS changed_at,
    ['name', 'email', 'phone', 'address', 'city', 'state', 'zipcode', 'country'][n] AS field,
    earlier[n] AS old_value,
    profile[n] AS new_value,
    hash_changed
FROM pairs
JOIN generate_series(1, 8) AS fields(n) ON earlier[n] IS DISTINCT FROM profile[n]
WHERE earlier IS NOT NULL
