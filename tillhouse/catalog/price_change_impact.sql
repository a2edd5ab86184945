WITH moves AS (
    SELECT
        seq,
        productid AS product_id,
        updated_at::DATE AS change_date,
        lag(price) OVER (PARTITION BY productid ORDER BY updated_at, seq) AS old_price,
        price AS new_price
    FROM product_records
    WHERE productid IS NOT NULL AND op IN ('I', 'U') AND price > 0
    QUALIFY old_price <> new_price
), sold AS (
    SELECT productid, order_date, quantity FROM first_lines JOIN first_orders USING (orderid)
)
SELECT
    moves.*,
    count(*) FILTER (change_date - order_date BETWEEN 1 AND 14) AS lines_before,
    coalesce(sum(quantity) FILTER (change_date - order_date BETWEEN 1 AND 14), 0)::BIGINT
        AS units_before,
    count(*) FILTER (order_date - change_date BETWEEN 1 AND 14) AS lines_after,
    coalesce(sum(quantity) FILTER (order_date - change_date BETWEEN 1 AND 14), 0)::BIGINT
        AS units_after
FROM moves
LEFT JOIN sold ON productid = product_id
GROUP BY ALL
