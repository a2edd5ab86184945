WITH bought AS (
    SELECT o.*, c.city, c.country
    FROM first_orders AS o
    JOIN bronze_customers AS c USING (customerid)
    WHERE c.op IN ('I', 'U', 'D') AND c.updated_at::DATE <= order_date
    QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY c.updated_at DESC, c.seq DESC) = 1
        AND c.op <> 'D'
)
SELECT
    orderid AS order_id, order_date,
    paymentmethod AS payment_method, orderplatform AS order_platform,
    month(order_date)::INT AS order_month, year(order_date)::INT AS order_year,
    orderdetailid AS order_details_id, quantity AS product_quantity,
    productname AS product_name, brandname AS brand_name, productcategory AS product_category,
    cents_price::DOUBLE * quantity AS total_revenue,
    customerid AS customer_id, city AS cust_city, country AS cust_country
FROM first_lines
JOIN bought USING (orderid)
JOIN product_records AS p USING (productid)
WHERE p.op IN ('I', 'U', 'D') AND p.updated_at::DATE <= order_date
QUALIFY row_number() OVER (PARTITION BY orderdetailid ORDER BY p.updated_at DESC, p.seq DESC) = 1
    AND p.op <> 'D'
