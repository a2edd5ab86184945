SELECT order_details_id, order_id, product_id, product_quantity, ingestion_date
FROM silver_order_details
WHERE order_details_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_details_id ORDER BY ingestion_date, seq) = 1
