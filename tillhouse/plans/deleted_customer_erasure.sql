WITH deleted AS (
    SELECT customer_id FROM (
        SELECT * FROM silver_customers
        QUALIFY 1 = row_number() OVER (
            PARTITION BY customer_id, ingestion_date ORDER BY updated_at DESC, seq DESC
        )
    )
    WHERE customer_id IS NOT NULL AND cdc_operation IN ('I', 'U', 'D')
    GROUP BY customer_id
    HAVING arg_max(cdc_operation, ingestion_date) = 'D'
), layered AS (
    SELECT unnest(['bronze', 'silver']) AS layer, * FROM silver_customers
    UNION ALL BY NAME
    SELECT 'dimension' AS layer, * FROM customer_versions
)
SELECT
    layer, layered.customer_id, ingestion_date AS load_date,
    deleted.customer_id IS NOT NULL AS erased,
    if(erased, NULL, cust_first_name) AS first_name,
    if(erased, NULL, cust_email) AS email,
    if(erased, NULL, cust_phone) AS phone,
    if(erased, NULL, cust_address) AS address,
    cust_city AS city,
    cust_country AS country
FROM layered LEFT JOIN deleted ON layered.customer_id = deleted.customer_id
