WITH bands(productcategory, low, high) AS (VALUES
    ('Electronics', 500, 100000), ('Clothing', 200, 15000), ('Home & Kitchen', 300, 50000),
    ('Books', 50, 5000), ('Sports & Fitness', 300, 30000), ('Toys & Games', 100, 10000),
    ('Beauty & Personal Care', 50, 10000), ('Automotive', 200, 50000),
    ('Food & Grocery', 10, 5000), ('Office Supplies', 50, 20000)
)
SELECT
    productid AS product_id,
    productcategory AS product_category,
    price,
    CASE WHEN price < low THEN low WHEN price > high THEN high ELSE price END AS clamped_price,
    CASE
        WHEN clamped_price > 1000 THEN round_even(clamped_price / 100, 0) * 100
        ELSE round_even(clamped_price / 10, 0) * 10
    END - 1 AS price_point
FROM live_products
LEFT JOIN bands USING (productcategory)
