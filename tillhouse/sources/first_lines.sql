-- Each order line as it was first sent.
SELECT *
FROM bronze_order_details
WHERE orderdetailid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY orderdetailid ORDER BY seq) = 1
