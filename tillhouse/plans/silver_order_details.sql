SELECT
    seq,
    nullif(orderdetailid, '') AS order_details_id,
    nullif(orderid, '') AS order_id,
    nullif(productid, '') AS product_id,
    quantity AS product_quantity,
    created_at, updated_at,
    nullif(batch_id, '') AS batch_id,
    nullif(source, '') AS source,
    process_date AS ingestion_date
FROM bronze_order_details
