SELECT
    'line_without_order' AS finding, orderdetailid AS record_id, orderid AS missing_id, process_date
FROM first_lines ANTI JOIN first_orders USING (orderid)
UNION ALL
SELECT 'line_without_product', orderdetailid, productid, process_date
FROM first_lines ANTI JOIN known_products USING (productid)
UNION ALL
SELECT 'order_without_customer', orderid, customerid, process_date
FROM first_orders ANTI JOIN known_customers USING (customerid)
UNION ALL
SELECT 'order_without_lines', orderid, NULL, process_date
FROM first_orders ANTI JOIN first_lines USING (orderid)
