WITH changes AS (
    SELECT
        'customers' AS table_name, ingestion_date, customer_id AS id, cdc_operation, updated_at, seq
    FROM silver_customers
    UNION ALL
    SELECT 'products', ingestion_date, product_id, cdc_operation, updated_at, seq
    FROM silver_products
), ranked AS (
    SELECT *, coalesce(cdc_operation, '') AS op, if(id IS NULL, 0, row_number() OVER race) AS place
    FROM changes
    WINDOW race AS (PARTITION BY table_name, ingestion_date, id ORDER BY updated_at DESC, seq DESC)
)
SELECT
    table_name,
    ingestion_date AS process_date,
    count(*) AS row_count,
    count(*) FILTER (place = 0) AS without_id,
    count(*) FILTER (place > 1) AS superseded,
    count(*) FILTER (place = 1 AND op NOT IN ('I', 'U', 'D')) AS ignored,
    count(*) FILTER (place = 1 AND op IN ('U', 'D')) AS closing,
    count(*) FILTER (place = 1 AND op IN ('I', 'U')) AS opening
FROM ranked
GROUP BY table_name, ingestion_date
