WITH first_load AS (
    SELECT * FROM bronze_customers
    WHERE customerid IS NOT NULL AND op IN ('I', 'U', 'D')
        AND process_date = (SELECT min(process_date) FROM bronze_customers)
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY updated_at DESC, seq DESC) = 1
        AND op <> 'D'
)
SELECT
    customerid AS customer_id,
    CASE WHEN a.seq IS NULL THEN 'I' WHEN b.seq IS NULL THEN 'D' ELSE 'U' END AS net_op,
    CASE WHEN net_op = 'U' THEN concat_ws(
        ',',
        if(a.name IS DISTINCT FROM b.name, 'name', NULL),
        if(a.email IS DISTINCT FROM b.email, 'email', NULL),
        if(a.phone IS DISTINCT FROM b.phone, 'phone', NULL),
        if(a.address IS DISTINCT FROM b.address, 'address', NULL),
        if(a.city IS DISTINCT FROM b.city, 'city', NULL),
        if(a.state IS DISTINCT FROM b.state, 'state', NULL),
        if(a.zipcode IS DISTINCT FROM b.zipcode, 'zipcode', NULL),
        if(a.country IS DISTINCT FROM b.country, 'country', NULL)
    ) END AS changed_fields,
    a.seq AS old_seq,
    b.seq AS new_seq
FROM first_load AS a
FULL JOIN live_customers AS b USING (customerid)
WHERE changed_fields IS DISTINCT FROM ''
