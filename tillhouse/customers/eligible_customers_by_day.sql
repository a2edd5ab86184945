SELECT
    moment::DATE AS calendar_date,
    count(*) FILTER (signup_date = moment) AS new_customers,
    count(*) AS eligible_customers
FROM generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS days(moment)
JOIN known_customers ON signup_date <= moment
GROUP BY moment
HAVING count(*) >= 100
