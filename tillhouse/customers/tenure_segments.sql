SELECT
    customerid AS customer_id,
    signup_date,
    (DATE '2025-01-25' - signup_date)::INT AS tenure_days,
    segment,
    coalesce(weight, 0.05) AS weight
FROM live_customers
LEFT JOIN tenure_bands ON DATE '2025-01-25' - signup_date BETWEEN first_day AND last_day
