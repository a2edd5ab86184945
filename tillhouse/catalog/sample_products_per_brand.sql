WITH candidates AS (
    SELECT
        *,
        1 / greatest(price, 100) AS weight,
        (('0x' || md5('42:' || productid)[:13])::BIGINT::DOUBLE + 0.5) / 2 ** 52 AS lot
    FROM live_products
    WHERE price IS NOT NULL
)
SELECT
    brandname AS brand_name,
    (row_number() OVER (PARTITION BY brandname ORDER BY -ln(lot) / weight))::INT AS pick_no,
    productid AS product_id,
    price, weight
FROM candidates
QUALIFY pick_no <= 5
