WITH placed AS (
    SELECT customerid, order_date, count(*) AS orders FROM first_orders GROUP BY ALL
), lived AS (
    SELECT customerid, moment::DATE AS order_date, order_date - signup_date AS tenure
    FROM known_customers
    JOIN generate_series(DATE '2024-01-01', DATE '2025-01-24', INTERVAL 1 DAY) AS days(moment)
        ON signup_date <= moment
)
SELECT
    segment, weight,
    count(tenure) AS customer_days,
    coalesce(sum(placed.orders), 0)::BIGINT AS orders,
    count(DISTINCT placed.customerid) AS buyers,
    coalesce(sum(placed.orders), 0) / nullif(count(tenure), 0) AS daily_rate
FROM tenure_bands
LEFT JOIN lived ON tenure BETWEEN first_day AND last_day
LEFT JOIN placed USING (customerid, order_date)
GROUP BY segment, weight
