WITH hours AS (
    SELECT order_date, isodow(order_date) AS weekday, hour(orderdate) AS hour_of_day, count(*) AS n
    FROM first_orders
    WHERE orderdate IS NOT NULL
    GROUP BY ALL
)
SELECT
    weekday::INT AS weekday,
    hour_of_day::INT AS hour_of_day,
    coalesce(sum(n), 0)::BIGINT AS orders,
    coalesce(sum(n), 0) / (SELECT sum(n) FROM hours) AS share,
    coalesce(max(n), 0) AS peak_orders,
    first(order_date ORDER BY n DESC, order_date) AS peak_date
FROM (SELECT slot // 24 + 1 AS weekday, slot % 24 AS hour_of_day FROM range(168) AS week(slot))
LEFT JOIN hours USING (weekday, hour_of_day)
GROUP BY weekday, hour_of_day
