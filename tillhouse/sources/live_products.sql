-- The present row of every product that isn't deleted.
SELECT *
FROM product_records
WHERE productid IS NOT NULL AND op IN ('I', 'U', 'D')
QUALIFY row_number() OVER (PARTITION BY productid ORDER BY updated_at DESC, seq DESC) = 1
    AND op <> 'D'
