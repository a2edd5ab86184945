SELECT
    if(grouping(productcategory) = 1, 'all', 'category') AS scope,
    productcategory AS product_category,
    count(*) AS products,
    count(price) AS priced,
    min(price) AS min_price,
    max(price) AS max_price,
    avg(price) AS mean_price
FROM live_products
GROUP BY ROLLUP (productcategory)
