SELECT DISTINCT
    o.seq AS order_seq,
    l.seq AS line_seq,
    orderid AS order_id,
    orderdetailid AS order_details_id,
    customerid AS order_customer_id,
    orderdate AS order_ts,
    productid AS product_id,
    quantity AS product_quantity
FROM bronze_orders AS o
JOIN bronze_order_details AS l USING (orderid)
WHERE l.updated_at BETWEEN o.updated_at - INTERVAL 7 DAY AND o.updated_at + INTERVAL 7 DAY
