SELECT
    seq,
    nullif(orderid, '') AS order_id,
    nullif(customerid, '') AS order_customer_id,
    orderdate::DATE AS order_date,
    nullif(paymentmethod, '') AS payment_method,
    nullif(orderplatform, '') AS order_platform,
    created_at, updated_at,
    nullif(batch_id, '') AS batch_id,
    nullif(source, '') AS source,
    year(orderdate)::INT AS order_year,
    month(orderdate)::INT AS order_month,
    process_date AS ingestion_date
FROM bronze_orders
