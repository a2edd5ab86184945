WITH lines AS (
    SELECT
        file_path,
        fields[list_position(header, 'quantity')] AS quantity,
        least(list_position(header, 'orderdetailid'), list_position(header, 'orderdetailsid'))
            AS id,
        CASE
            WHEN len(fields) <> len(header) THEN 'malformed'
            WHEN fields[id] IS NULL THEN 'missing_key'
            WHEN quantity IS NULL THEN 'accepted'
            WHEN quantity SIMILAR TO '-?\d+' AND try_cast(quantity AS BIGINT) IS NOT NULL
                THEN 'accepted'
            ELSE 'bad_quantity'
        END AS outcome
    FROM parsed_records
)
SELECT
    file_path,
    count(outcome) AS records,
    count(*) FILTER (outcome = 'malformed') AS malformed,
    count(*) FILTER (outcome = 'missing_key') AS missing_key,
    count(*) FILTER (outcome = 'bad_quantity') AS bad_quantity,
    count(*) FILTER (outcome = 'accepted') AS accepted
FROM landed_files
LEFT JOIN lines USING (file_path)
WHERE starts_with(file_path, 'Bronze/order_details/') AND file_path LIKE '%.csv'
GROUP BY file_path
