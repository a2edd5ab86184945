WITH daily AS (
    SELECT brandname, order_date, sum(revenue) AS amount FROM sold_lines GROUP BY ALL
), looking_back AS (
    SELECT today.brandname, today.order_date, today.order_date - past.order_date AS ago, past.amount
    FROM daily AS today
    JOIN daily AS past ON past.brandname IS NOT DISTINCT FROM today.brandname
        AND past.order_date <= today.order_date
)
SELECT
    brandname AS brand_name,
    order_date,
    sum(if(ago = 0, amount, 0))::DOUBLE AS revenue,
    sum(if(ago < 7, amount, 0))::DOUBLE AS revenue_7d,
    sum(if(ago < 28, amount, 0))::DOUBLE AS revenue_28d,
    sum(if(ago < dayofyear(order_date), amount, 0))::DOUBLE AS revenue_ytd,
    sum(if(ago = 7, amount, 0))::DOUBLE AS revenue_week_ago
FROM looking_back
GROUP BY brandname, order_date
