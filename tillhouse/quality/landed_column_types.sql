WITH cells AS (
    SELECT table_name, unnest(header) AS column_name, unnest(fields) AS cell
    FROM parsed_records
    WHERE len(fields) = len(header)
)
SELECT
    table_name, column_name,
    count(*) AS value_count,
    count(*) FILTER (cell SIMILAR TO '-?\d{1,18}' AND cell NOT SIMILAR TO '-?0\d.*')
        AS fits_bigint,
    count(*) FILTER (cell SIMILAR TO '-?\d+(\.\d+)?' AND cell NOT SIMILAR TO '-?0\d.*')
        AS fits_double,
    count(try_cast(cell AS DATE)) FILTER (cell SIMILAR TO '\d{4}-\d\d-\d\d') AS fits_date,
    count(try_cast(cell AS TIMESTAMP)) FILTER (
        cell SIMILAR TO '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?'
    ) AS fits_timestamp,
    CASE value_count
        WHEN fits_bigint THEN 'bigint'
        WHEN fits_double THEN 'double'
        WHEN fits_date THEN 'date'
        WHEN fits_timestamp THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type
FROM cells
WHERE cell IS NOT NULL
GROUP BY table_name, column_name
