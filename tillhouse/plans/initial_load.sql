SELECT
    orderid AS order_id,
    order_date,
    nullif(paymentmethod, '') AS payment_method,
    nullif(orderplatform, '') AS order_platform,
    month(order_date)::INT AS order_month,
    year(order_date)::INT AS order_year,
    orderdetailid AS order_details_id,
    quantity AS product_quantity,
    nullif(productname, '') AS product_name,
    nullif(brandname, '') AS brand_name,
    nullif(productcategory, '') AS product_category,
    cents_price::DOUBLE * quantity AS total_revenue,
    customerid AS customer_id,
    nullif(city, '') AS cust_city,
    nullif(country, '') AS cust_country
FROM sold_lines
JOIN known_customers USING (customerid)
WHERE '' NOT IN (orderid, orderdetailid, productid, customerid)
