WITH products AS (
    SELECT * FROM product_records
    QUALIFY op IN ('I', 'U') AND 1 = row_number() OVER (
        PARTITION BY productid, process_date ORDER BY updated_at DESC, seq DESC
    )
), buyers AS (
    SELECT * FROM bronze_customers
    QUALIFY op IN ('I', 'U') AND 1 = row_number() OVER (
        PARTITION BY customerid, process_date ORDER BY updated_at DESC, seq DESC
    )
), per_line AS (
    SELECT
        date_trunc('month', order_date)::DATE AS month_start,
        count(*) AS pairings,
        arg_max(coalesce(cents_price * quantity, 0), products.process_date) AS once,
        sum(coalesce(cents_price * quantity, 0)) AS paired
    FROM first_lines
    JOIN first_orders USING (orderid)
    JOIN products USING (productid)
    JOIN buyers USING (customerid)
    WHERE '' NOT IN (orderdetailid, orderid, productid, customerid)
    GROUP BY orderdetailid, month_start
)
SELECT
    month_start,
    count(*) AS line_count,
    sum(pairings)::BIGINT AS mart_rows,
    sum(once)::DOUBLE AS single_revenue,
    sum(paired)::DOUBLE AS mart_revenue,
    mart_revenue / nullif(single_revenue, 0) AS inflation
FROM per_line
GROUP BY month_start
