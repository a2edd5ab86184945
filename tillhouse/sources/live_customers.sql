-- The present row of every customer who isn't deleted.
SELECT *
FROM bronze_customers
WHERE customerid IS NOT NULL AND op IN ('I', 'U', 'D')
QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY updated_at DESC, seq DESC) = 1
    AND op <> 'D'
