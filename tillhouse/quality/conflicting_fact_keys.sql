WITH contents AS (
    SELECT
        'orders' AS table_name, orderid AS record_id, seq, process_date,
        ['customerid', 'orderdate', 'paymentmethod', 'orderplatform'] AS names,
        [customerid, orderdate::VARCHAR, paymentmethod, orderplatform] AS content
    FROM bronze_orders
    UNION ALL
    SELECT
        'order_details', orderdetailid, seq, process_date,
        ['orderid', 'productid', 'quantity'], [orderid, productid, quantity::VARCHAR]
    FROM bronze_order_details
)
SELECT
    table_name, record_id,
    count(DISTINCT seq) AS sendings,
    count(DISTINCT content) AS variants,
    concat_ws(
        ',',
        if(count(DISTINCT content[1:1]) > 1, names[1], NULL),
        if(count(DISTINCT content[2:2]) > 1, names[2], NULL),
        if(count(DISTINCT content[3:3]) > 1, names[3], NULL),
        if(count(DISTINCT content[4:4]) > 1, names[4], NULL)
    ) AS differing_columns,
    min(process_date) AS first_process_date,
    max(process_date) AS last_process_date
FROM contents
WHERE record_id IS NOT NULL
GROUP BY table_name, record_id, names
HAVING variants > 1
