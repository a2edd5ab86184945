-- How far one change may move a price, for every category in the product feed.
SELECT DISTINCT
    productcategory AS category,
    CASE
        WHEN category = 'Electronics' THEN -0.10
        WHEN category IN ('Clothing', 'Beauty & Personal Care') THEN -0.30
        ELSE -0.05
    END AS low,
    if(category = 'Electronics', 0.10, 0.05) AS high
FROM bronze_products
