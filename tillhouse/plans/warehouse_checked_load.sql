WITH offered AS (
    SELECT
        'stage_dim_customer' AS table_name, seq, customer_id AS id,
        [customer_id, cust_email, cust_phone, cust_city, cust_country,
            cust_first_name, cust_last_name] AS short_texts,
        length(cust_address) > 65535 OR length(cdc_operation) > 50 AS other_too_long
    FROM silver_customers
    UNION
    SELECT
        'stage_dim_product', seq, product_id,
        [product_id, product_name, brand_name, product_category], length(cdc_operation) > 50
    FROM silver_products
    UNION
    SELECT
        'fact_orders', seq, order_id,
        [order_id, order_customer_id, payment_method, order_platform], false
    FROM silver_orders
    UNION
    SELECT
        'fact_order_details', seq, order_details_id, [order_details_id, order_id, product_id], false
    FROM silver_order_details
), checked AS (
    SELECT
        *,
        CASE
            WHEN id IS NULL THEN 'null_key'
            WHEN list_max([length(t) FOR t IN short_texts]) > 64 OR other_too_long THEN 'too_long'
        END AS fault
    FROM offered
), judged AS (
    SELECT
        table_name, seq,
        CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN table_name LIKE 'fact%'
                AND seq > min(seq) OVER (PARTITION BY table_name, id, fault) THEN 'duplicate_key'
            ELSE 'loaded'
        END AS outcome
    FROM checked
)
SELECT table_name, outcome, count(seq) AS row_count, min(seq) AS first_seq, max(seq) AS last_seq
FROM unnest(['stage_dim_customer', 'stage_dim_product', 'fact_orders', 'fact_order_details'])
    AS targets(table_name)
JOIN unnest(['loaded', 'null_key', 'too_long', 'duplicate_key']) AS outcomes(outcome) ON true
LEFT JOIN judged USING (table_name, outcome)
GROUP BY ALL
