WITH arrivals AS (
    SELECT customerid, min(process_date) AS resolved_date
    FROM bronze_customers
    WHERE op IN ('I', 'U')
    GROUP BY ALL
)
SELECT
    customerid AS customer_id,
    min(process_date) AS placeholder_date,
    resolved_date,
    count(*) AS early_orders,
    (resolved_date - min(process_date))::INT AS days_waiting
FROM first_orders
LEFT JOIN arrivals USING (customerid)
WHERE customerid IS NOT NULL AND (resolved_date IS NULL OR resolved_date > process_date)
GROUP BY customerid, resolved_date
