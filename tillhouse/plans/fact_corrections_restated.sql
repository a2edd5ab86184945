WITH phases(corrected) AS (VALUES (false), (true)),
phase_orders AS (
    SELECT * FROM bronze_orders, phases WHERE orderid <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY corrected, orderid
        ORDER BY if(corrected AND op = 'U', (process_date, seq), NULL) DESC NULLS LAST, process_date, seq
    )
), phase_lines AS (
    SELECT * FROM bronze_order_details, phases WHERE orderdetailid <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY corrected, orderdetailid
        ORDER BY if(corrected AND op = 'U', (process_date, seq), NULL) DESC NULLS LAST, process_date, seq
    )
), present_products AS (
    SELECT * FROM product_versions WHERE closed_at IS NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY product_id ORDER BY ingestion_date DESC)
)
SELECT
    if(bool_and(corrected), 'added', 'withdrawn') AS change_type,
    orderdetailid AS order_details_id,
    orderid AS order_id,
    orderdate::DATE AS order_date,
    nullif(paymentmethod, '') AS payment_method,
    nullif(orderplatform, '') AS order_platform,
    customerid AS customer_id,
    product_name,
    quantity AS product_quantity,
    product_price * quantity AS total_revenue
FROM phase_lines
JOIN phase_orders USING (corrected, orderid)
JOIN present_products ON product_id = productid
WHERE customerid IN (SELECT customer_id FROM customer_versions WHERE closed_at IS NULL)
GROUP BY ALL
HAVING count(*) = 1
