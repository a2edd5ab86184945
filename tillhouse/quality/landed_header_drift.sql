WITH feeds(table_name, own) AS (VALUES
    ('customers', 'customerid,name,email,phone,address,city,state,zipcode,country,signup_date'),
    ('products', 'productid,productname,brandname,productdescription,price,productcategory'),
    ('orders', 'orderid,customerid,orderdate,paymentmethod,orderplatform'),
    ('order_details', 'orderdetailid,orderid,productid,quantity')
), compared AS (
    SELECT
        *,
        string_split(own || ',op,created_at,updated_at,batch_id,source', ',') AS expected,
        [name FOR name IN expected IF name NOT IN header] AS missing,
        list_distinct([name FOR name IN header IF name NOT IN expected]) AS extra
    FROM parsed_files
    LEFT JOIN feeds USING (table_name)
)
SELECT
    file_path, table_name,
    CASE
        WHEN file_path NOT LIKE '%.csv' OR own IS NULL THEN 'ignored'
        WHEN header IS NULL THEN 'empty'
        WHEN header = expected THEN 'ok'
        WHEN missing = [] AND extra = [] THEN 'reordered'
        ELSE 'drifted'
    END AS status,
    if(status = 'drifted' AND missing <> [], array_to_string(list_sort(missing), ','), NULL)
        AS missing_columns,
    if(status = 'drifted' AND extra <> [], array_to_string(list_sort(extra), ','), NULL)
        AS extra_columns
FROM compared
