-- Every row of the four feeds, with its own id.
SELECT 'customers' AS table_name, process_date, batch_id, seq, customerid AS id
FROM bronze_customers
UNION ALL
SELECT 'products', process_date, batch_id, seq, productid
FROM bronze_products
UNION ALL
SELECT 'orders', process_date, batch_id, seq, orderid
FROM bronze_orders
UNION ALL
SELECT 'order_details', process_date, batch_id, seq, orderdetailid
FROM bronze_order_details
