WITH gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customerid ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customerid, order_date FROM first_orders)
    WHERE customerid IS NOT NULL AND order_date < '2025-01-25'
)
SELECT
    customerid AS customer_id,
    count(*) AS order_days,
    median(gap)::DOUBLE AS median_gap,
    max(gap)::INT AS max_gap,
    (DATE '2025-01-25' - max(order_date))::INT AS days_since_last,
    days_since_last > max_gap AS overdue
FROM gaps
GROUP BY customerid
HAVING count(*) >= 2
