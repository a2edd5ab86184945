WITH records AS (
    SELECT 'customers' AS table_name, seq, process_date, updated_at AS happened
    FROM bronze_customers
    UNION SELECT 'products', seq, process_date, updated_at FROM bronze_products
    UNION SELECT 'orders', seq, process_date, orderdate FROM bronze_orders
    UNION SELECT 'order_details', l.seq, l.process_date, orderdate
    FROM bronze_order_details AS l LEFT JOIN first_orders USING (orderid)
), delays AS (
    SELECT *, (process_date - happened::DATE)::INT AS delay FROM records
)
SELECT
    table_name, process_date,
    count(*) AS records,
    count(*) - count(delay) AS undated,
    count(*) FILTER (delay > 1) AS late,
    count(*) FILTER (delay < 0) AS early,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) * 50 + 99) // 100] AS median_delay,
    list(delay ORDER BY delay NULLS LAST)[(count(delay) * 95 + 99) // 100] AS p95_delay,
    max(delay) AS max_delay
FROM delays
GROUP BY table_name, process_date
