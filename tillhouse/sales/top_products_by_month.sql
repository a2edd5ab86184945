WITH totals AS (
    SELECT
        date_trunc('month', order_date)::DATE AS month_start,
        productcategory AS product_category,
        productid AS product_id,
        productname AS product_name,
        sum(units)::BIGINT AS units,
        sum(revenue)::DOUBLE AS revenue
    FROM sold_lines
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    month_start, product_category,
    (row_number() OVER race)::INT AS place,
    product_id, product_name, units, revenue
FROM totals
WINDOW race AS (PARTITION BY month_start, product_category ORDER BY revenue DESC, product_id)
QUALIFY place <= 10
