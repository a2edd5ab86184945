-- The product feed without copies, with each price as written and rounded half-up to cents.
SELECT DISTINCT
    *,
    price::VARCHAR::DECIMAL(24, 10) AS written_price,
    round(written_price, 2)::DECIMAL(18, 2) AS cents_price
FROM bronze_products
