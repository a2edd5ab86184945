-- Each order as it was first sent.
SELECT *, orderdate::DATE AS order_date
FROM bronze_orders
WHERE orderid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY orderid ORDER BY seq) = 1
