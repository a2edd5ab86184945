SELECT
    productid, seq, op, productname, brandname, productdescription, price, productcategory,
    updated_at,
    count(*) OVER (PARTITION BY productid) AS change_count
FROM product_records
WHERE productid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY productid ORDER BY updated_at DESC, seq DESC) = 1
