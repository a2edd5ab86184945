WITH moved AS (
    SELECT
        *,
        written_price * factor AS exact,
        if(exact % 0.02 = 0.005, exact - 0.005, round(exact, 2))::DECIMAL(18, 2) AS half_even
    FROM bounded_requests
)
SELECT
    change_id, productid, productname, brandname, productdescription,
    if(half_even < 1, 1, half_even)::DOUBLE AS price,
    productcategory,
    'U' AS op,
    requested_at AS created_at,
    requested_at AS updated_at,
    strftime(requested_at, '%Y%m%d_%H%M%S') AS batch_id,
    'repricing' AS source,
    moved.price AS old_price,
    applied_rate
FROM moved
