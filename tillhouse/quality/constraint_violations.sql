WITH counts AS (
    SELECT 'bronze_customers' AS table_name, [
        ('not_null', 'customerid', count(*) - count(customerid)),
        ('max_length', 'customerid', count(*) FILTER (length(customerid) > 64)),
        ('max_length', 'email', count(*) FILTER (length(email) > 64)),
        ('max_length', 'phone', count(*) FILTER (length(phone) > 64)),
        ('max_length', 'address', count(*) FILTER (length(address) > 65535)),
        ('max_length', 'city', count(*) FILTER (length(city) > 64)),
        ('max_length', 'country', count(*) FILTER (length(country) > 64)),
        ('max_length', 'op', count(*) FILTER (length(op) > 50))
    ] AS findings FROM bronze_customers
    UNION ALL
    SELECT 'bronze_products', [
        ('not_null', 'productid', count(*) - count(productid)),
        ('max_length', 'productid', count(*) FILTER (length(productid) > 64)),
        ('max_length', 'productname', count(*) FILTER (length(productname) > 64)),
        ('max_length', 'brandname', count(*) FILTER (length(brandname) > 64)),
        ('max_length', 'productcategory', count(*) FILTER (length(productcategory) > 64)),
        ('max_length', 'op', count(*) FILTER (length(op) > 50))
    ] FROM bronze_products
    UNION ALL
    SELECT 'bronze_orders', [
        ('not_null', 'orderid', count(*) - count(orderid)),
        ('primary_key', 'orderid', count(orderid) - count(DISTINCT orderid)),
        ('max_length', 'orderid', count(*) FILTER (length(orderid) > 64)),
        ('max_length', 'customerid', count(*) FILTER (length(customerid) > 64)),
        ('max_length', 'paymentmethod', count(*) FILTER (length(paymentmethod) > 64)),
        ('max_length', 'orderplatform', count(*) FILTER (length(orderplatform) > 64))
    ] FROM bronze_orders
    UNION ALL
    SELECT 'bronze_order_details', [
        ('not_null', 'orderdetailid', count(*) - count(orderdetailid)),
        ('primary_key', 'orderdetailid', count(orderdetailid) - count(DISTINCT orderdetailid)),
        ('max_length', 'orderdetailid', count(*) FILTER (length(orderdetailid) > 64)),
        ('max_length', 'orderid', count(*) FILTER (length(orderid) > 64)),
        ('max_length', 'productid', count(*) FILTER (length(productid) > 64))
    ] FROM bronze_order_details
)
SELECT table_name, finding[1] AS rule, finding[2] AS column_name, finding[3] AS violations
FROM (SELECT table_name, unnest(findings) AS finding FROM counts)
