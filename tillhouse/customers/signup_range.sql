SELECT
    process_date,
    count(*) AS row_count,
    count(DISTINCT customerid) AS customers,
    count(*) - count(signup_date) AS missing_signups,
    min(signup_date) AS first_signup,
    max(signup_date) AS last_signup
FROM bronze_customers
GROUP BY ROLLUP (process_date)
