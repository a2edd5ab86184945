WITH gaps AS (
    SELECT
        customerid, orderdate,
        orderdate - lag(orderdate) OVER (PARTITION BY customerid ORDER BY orderdate) AS gap
    FROM first_orders
    WHERE customerid IS NOT NULL AND orderdate IS NOT NULL
), numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > INTERVAL 30 MINUTE)
            OVER (PARTITION BY customerid ORDER BY orderdate) AS session_no
    FROM gaps
)
SELECT
    customerid AS customer_id,
    min(orderdate) AS session_start,
    max(orderdate) AS session_end,
    count(*) AS orders
FROM numbered
GROUP BY customerid, session_no
HAVING count(*) >= 2
