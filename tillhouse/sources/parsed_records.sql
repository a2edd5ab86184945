-- One row per record of the landed CSV files, with empty fields as null.
SELECT file_path, table_name, header, [nullif(field, '') FOR field IN record] AS fields
FROM parsed_files, unnest(records) AS each(record)
WHERE file_path LIKE '%.csv'
