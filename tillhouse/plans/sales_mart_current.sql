SELECT * EXCLUDE (origin)
FROM mart_pairings
WHERE origin.product_seq IN (
    SELECT arg_max(seq, ingestion_date) FROM product_versions
    WHERE closed_at IS NULL GROUP BY product_id
) AND origin.customer_seq IN (
    SELECT arg_max(seq, ingestion_date) FROM customer_versions
    WHERE closed_at IS NULL GROUP BY customer_id
)
