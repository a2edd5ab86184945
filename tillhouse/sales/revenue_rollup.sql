SELECT
    CASE grouping(order_year, order_month, productcategory)
        WHEN 0 THEN 'category' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'total'
    END AS group_level,
    order_year, order_month,
    productcategory AS product_category,
    count(*) AS line_count,
    count(DISTINCT orderid) AS orders,
    sum(units)::BIGINT AS units,
    sum(revenue)::DOUBLE AS revenue
FROM (
    SELECT *, year(order_date)::INT AS order_year, month(order_date)::INT AS order_month
    FROM sold_lines
)
GROUP BY ROLLUP (order_year, order_month, productcategory)
HAVING count(*) > 0
