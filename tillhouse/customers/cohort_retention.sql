WITH members AS (
    SELECT
        customerid,
        date_trunc('month', signup_date)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM known_customers
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date)::INT AS months_since,
    cohort_size,
    count(DISTINCT customerid) AS buyers,
    count(*) AS orders,
    buyers / cohort_size AS retention
FROM members
JOIN first_orders USING (customerid)
WHERE order_date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
