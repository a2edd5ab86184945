WITH fates AS (
    SELECT
        l.process_date,
        quantity,
        CASE
            WHEN row_number() OVER (PARTITION BY l.seq) > 1 THEN 'copy'
            WHEN orderdetailid IS NULL THEN 'null_key'
            WHEN l.seq > min(l.seq) OVER (PARTITION BY orderdetailid) THEN 'resent'
            WHEN o.seq IS NULL THEN 'no_order'
            WHEN p.seq IS NULL THEN 'no_product'
            WHEN c.seq IS NULL THEN 'no_customer'
            ELSE 'matched'
        END AS fate
    FROM bronze_order_details AS l
    LEFT JOIN first_orders AS o USING (orderid)
    LEFT JOIN known_products AS p USING (productid)
    LEFT JOIN known_customers AS c USING (customerid)
)
SELECT process_date, fate, count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS units
FROM fates
GROUP BY ALL
