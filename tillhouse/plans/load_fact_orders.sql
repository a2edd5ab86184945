SELECT
    order_id, order_customer_id, order_date, NULL::VARCHAR AS order_status,
    payment_method, order_platform, order_year, order_month, ingestion_date
FROM silver_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date, seq) = 1
