WITH daily AS (
    SELECT
        order_date, productcategory, count(*) AS n,
        strftime(order_date, '%m-%d') IN (SELECT month_day FROM sale_days) AS on_sale
    FROM sold_lines
    WHERE order_date IS NOT NULL
    GROUP BY order_date, productcategory
)
SELECT
    sale.order_date AS sale_date,
    sale.productcategory AS product_category,
    sale.n AS line_count,
    count(DISTINCT other.order_date)::INT AS comparison_days,
    sum(if(other.productcategory IS NOT DISTINCT FROM sale.productcategory, other.n, 0))
        / nullif(comparison_days, 0) AS baseline_lines,
    sale.n / nullif(baseline_lines, 0) AS uplift
FROM daily AS sale
LEFT JOIN daily AS other
    ON NOT other.on_sale AND abs(other.order_date - sale.order_date) IN (7, 14, 21, 28)
WHERE sale.on_sale
GROUP BY sale.order_date, sale.productcategory, sale.n
