WITH labelled AS (
    SELECT
        *,
        nullif(lower(trim(orderplatform, ' ')), '') AS order_platform,
        nullif(lower(trim(paymentmethod, ' ')), '') AS payment_method
    FROM sold_lines
)
SELECT
    ['both', 'platform', 'payment', 'total'][grouping(order_platform, payment_method) + 1]
        AS group_level,
    order_platform, payment_method,
    count(DISTINCT orderid) AS orders,
    count(DISTINCT customerid) AS buyers,
    sum(revenue)::DOUBLE AS revenue,
    sum(revenue)::DOUBLE / count(DISTINCT orderid) AS mean_order_value,
    count(DISTINCT orderid) / (SELECT count(DISTINCT orderid) FROM labelled) AS order_share
FROM labelled
GROUP BY CUBE (order_platform, payment_method)
HAVING count(*) > 0
