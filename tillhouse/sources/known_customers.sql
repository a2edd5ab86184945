-- The last known row of every customer, including closed accounts.
SELECT *
FROM bronze_customers
WHERE customerid IS NOT NULL AND op IN ('I', 'U')
QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY updated_at DESC, seq DESC) = 1
