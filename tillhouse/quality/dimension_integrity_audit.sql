WITH flagged AS (
    SELECT
        customer_id, closed_at,
        [name, cust_email, cust_phone, cust_address, cust_city, cust_country] AS tracked,
        tracked IS NOT DISTINCT FROM lag(tracked) OVER history AS unchanged,
        updated_at < max(updated_at) OVER history AS stale
    FROM customer_versions
    JOIN (SELECT DISTINCT seq, name FROM bronze_history_read) USING (seq)
    WINDOW history AS (PARTITION BY customer_id ORDER BY ingestion_date)
)
SELECT
    customer_id,
    count(*) AS versions,
    count(*) FILTER (closed_at IS NULL) AS active_versions,
    count(*) FILTER (unchanged) AS unchanged_versions,
    count(*) FILTER (stale) AS stale_versions
FROM flagged
GROUP BY customer_id
HAVING active_versions > 1 OR unchanged_versions > 0 OR stale_versions > 0
