-- The lines that have an order and a product, with their exact revenue.
SELECT
    orderdetailid, orderid, customerid, order_date, paymentmethod, orderplatform,
    productid, productname, brandname, productcategory, cents_price, quantity,
    coalesce(quantity, 0) AS units,
    coalesce(cents_price * quantity, 0) AS revenue
FROM first_lines
JOIN first_orders USING (orderid)
JOIN known_products USING (productid)
