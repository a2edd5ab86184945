SELECT
    orderdetailid AS order_details_id,
    orderid AS order_id,
    productid AS product_id,
    quantity AS product_quantity,
    process_date AS ingestion_date
FROM first_lines
