WITH changes AS (
    SELECT *, date_trunc('month', updated_at) AS month FROM product_records
    WHERE productid IS NOT NULL AND op IN ('I', 'U', 'D')
), months AS (
    SELECT last_day(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))) AS month_end
    FROM changes
)
SELECT
    month_end,
    productid AS product_id,
    productname AS product_name,
    productcategory AS product_category,
    cents_price::DOUBLE AS product_price,
    (month_end - updated_at::DATE)::INT AS days_unchanged
FROM months
JOIN changes ON updated_at::DATE <= month_end
QUALIFY op <> 'D'
    AND row_number() OVER (PARTITION BY month_end, productid ORDER BY updated_at DESC, seq DESC) = 1
