-- The versions that merging each day's product changes in turn leaves.
WITH winners AS (
    SELECT * FROM silver_products
    WHERE product_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY product_id, ingestion_date ORDER BY updated_at DESC, seq DESC
    )
)
SELECT
    *,
    (
        SELECT min(record_start_ts) FROM winners AS later
        WHERE later.product_id = version.product_id
            AND later.ingestion_date > version.ingestion_date
            AND later.cdc_operation IN ('U', 'D')
    ) AS closed_at
FROM winners AS version
WHERE cdc_operation IN ('I', 'U')
