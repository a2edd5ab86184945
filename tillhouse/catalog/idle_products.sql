WITH sold AS (
    SELECT productid, max(order_date) AS last_sold, sum(quantity) AS units
    FROM first_lines
    JOIN first_orders USING (orderid)
    WHERE quantity > 0 AND order_date < '2025-01-25'
    GROUP BY productid
)
SELECT
    productid AS product_id,
    productname AS product_name,
    productcategory AS product_category,
    last_sold,
    (DATE '2025-01-25' - last_sold)::INT AS idle_days,
    coalesce(units, 0)::BIGINT AS lifetime_units
FROM live_products
LEFT JOIN sold USING (productid)
WHERE last_sold IS NULL OR last_sold < '2024-10-27'
