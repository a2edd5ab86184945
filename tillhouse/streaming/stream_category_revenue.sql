SELECT
    l.process_date,
    productcategory AS product_category,
    count(*) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(cents_price * quantity), 0)::DOUBLE AS revenue
FROM first_lines AS l
JOIN known_products USING (productid)
GROUP BY ALL
