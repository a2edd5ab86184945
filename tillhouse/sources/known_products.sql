-- The last known row of every product, including withdrawn ones.
SELECT *
FROM product_records
WHERE productid IS NOT NULL AND op IN ('I', 'U')
QUALIFY row_number() OVER (PARTITION BY productid ORDER BY updated_at DESC, seq DESC) = 1
