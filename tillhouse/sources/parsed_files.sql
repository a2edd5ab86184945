-- Each landed file's lower-cased header, and its records as lists of unquoted fields.
WITH split AS (
    SELECT
        file_path,
        [
            [
                if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(',' || line, ',((?:"[^"]*")*[^,]*)', 1)
            ]
            FOR line IN regexp_extract_all(file_text, '(?:"[^"]*"|[^"\r\n])+')
        ] AS lines
    FROM landed_files
)
SELECT
    file_path,
    string_split(file_path, '/')[2] AS table_name,
    [lower(name) FOR name IN lines[1]] AS header,
    lines[2:] AS records
FROM split
