-- The price requests for live products, with the rate that each product's category allows.
SELECT
    live_products.*, change_id, change_rate, requested_at,
    least(greatest(change_rate, low), high) AS applied_rate,
    1 + applied_rate::VARCHAR::DECIMAL(9, 8) AS factor
FROM (SELECT DISTINCT * FROM price_changes WHERE change_rate IS NOT NULL)
JOIN live_products USING (productid)
JOIN price_bounds ON category IS NOT DISTINCT FROM productcategory
