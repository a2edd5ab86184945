SELECT customerid AS customer_id, name, email, signup_date
FROM live_customers
QUALIFY row_number() OVER (ORDER BY md5('42:' || customerid)) <= greatest(1, count(*) OVER () // 50)
