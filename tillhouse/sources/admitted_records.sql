-- One row per record of the feeds' landed CSV files, with its typed values and its first fault.
WITH numbered AS (
    SELECT file_path, landed_at, table_name, header,
        unnest(records) AS fields, generate_subscripts(records, 1) AS record_no
    FROM parsed_files JOIN landed_files USING (file_path)
    WHERE file_path SIMILAR TO 'Bronze/(customers|products|orders|order_details)/.*\.csv'
), named AS (
    SELECT *, [
        nullif(fields[list_min([list_position(header, name) FOR name IN names])], '')
        FOR names IN [
            CASE table_name
                WHEN 'order_details' THEN ['orderdetailid', 'orderdetailsid']
                ELSE [table_name[:-2] || 'id']
            END,
            ['customerid', 'ordercustomerid'], ['orderdate'], ['updated_at'], ['quantity'],
            ['price'], ['order_status'], ['productname'], ['address'], ['op']
        ]
    ] AS cells
    FROM numbered
), typed AS (
    SELECT *,
        try_cast(regexp_extract(file_path, '/date=(\d{4}-\d\d-\d\d)/', 1) AS DATE) AS folder_day,
        [
            try_cast(regexp_extract(cell,
                '^\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?)?$') AS TIMESTAMP)
            FOR cell IN cells[3:4]
        ] AS moments,
        try_cast(regexp_extract(cells[5], '^-?\d+$') AS BIGINT) AS quantity,
        try_cast(regexp_extract(cells[6], '^-?\d+(\.\d+)?$') AS DECIMAL(38, 10)) AS price
    FROM named
)
SELECT
    table_name, file_path, landed_at, record_no, folder_day, quantity, price,
    greatest(folder_day, (landed_at + INTERVAL 22 HOUR - INTERVAL 1 MICROSECOND)::DATE) AS due_day,
    cells[1] AS record_id, cells[2] AS buyer, moments[1] AS ordered_at, moments[2] AS updated_at,
    cells[7] AS order_status, cells[8] AS product_name, cells[9] AS address, cells[10] AS op,
    CASE
        WHEN len(fields) <> len(header) THEN 'malformed'
        WHEN folder_day IS NULL THEN 'bad_folder'
        WHEN record_id IS NULL THEN 'missing_key'
        WHEN table_name = 'products' AND cells[6] IS NOT NULL AND price IS NULL THEN 'bad_price'
        WHEN table_name = 'orders' AND cells[3] IS NOT NULL AND ordered_at IS NULL
            THEN 'bad_orderdate'
        WHEN table_name = 'order_details' AND cells[5] IS NOT NULL AND quantity IS NULL
            THEN 'bad_quantity'
    END AS fault
FROM typed
