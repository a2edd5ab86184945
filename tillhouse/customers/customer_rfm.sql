WITH buyers AS (
    SELECT
        customerid AS customer_id,
        (DATE '2025-01-25' - max(order_date))::INT AS recency_days,
        count(DISTINCT orderid) AS orders,
        sum(revenue)::DOUBLE AS revenue
    FROM sold_lines
    WHERE customerid IS NOT NULL AND order_date < '2025-01-25'
    GROUP BY customerid
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
