SELECT
    row_number() OVER (ORDER BY order_date DESC NULLS LAST, orderid) AS sort_position,
    orderid AS order_id,
    order_date,
    customerid AS order_customer_id,
    paymentmethod AS payment_method,
    orderplatform AS order_platform
FROM first_orders
