WITH counts AS (
    SELECT process_date, table_name, count(seq) AS n
    FROM (SELECT DISTINCT process_date FROM feed_rows)
    JOIN unnest(['customers', 'products', 'orders', 'order_details']) AS feeds(table_name) ON true
    LEFT JOIN feed_rows USING (process_date, table_name)
    GROUP BY ALL
)
SELECT
    process_date, table_name,
    if(n = 0, 'skipped', 'written') AS status,
    n AS bronze_rows,
    n AS silver_rows,
    (sum(n) OVER (PARTITION BY table_name ORDER BY process_date))::BIGINT AS silver_rows_to_date
FROM counts
