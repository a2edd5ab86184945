SELECT
    date_trunc('hour', orderdate) AS window_start,
    orderplatform AS order_platform,
    count(*) AS orders,
    min(orderdate) AS first_order_at,
    max(orderdate) AS last_order_at
FROM first_orders
WHERE orderdate IS NOT NULL
GROUP BY ALL
