WITH RECURSIVE steps AS (
    SELECT *, row_number() OVER (PARTITION BY productid ORDER BY requested_at, change_id) AS step
    FROM bounded_requests
), walk(product_id, start_price, running, applied, clamped) AS (
    SELECT productid, price, written_price, 0::BIGINT, 0::BIGINT
    FROM live_products
    WHERE price IS NOT NULL
    UNION ALL
    SELECT
        product_id,
        start_price,
        greatest(1, round(running * factor - if(running * factor % 0.02 = 0.005, 0.005, 0), 2)),
        step,
        clamped + (applied_rate <> change_rate)::INT
    FROM walk
    JOIN steps ON productid = product_id AND step = applied + 1
)
SELECT
    product_id, start_price,
    if(applied = 0, start_price, running::DECIMAL(18, 2)::DOUBLE) AS final_price,
    applied AS changes_applied,
    clamped AS changes_clamped
FROM walk
QUALIFY applied = max(applied) OVER (PARTITION BY product_id)
