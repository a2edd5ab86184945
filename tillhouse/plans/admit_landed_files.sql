SELECT
    table_name,
    due_day AS load_date,
    coalesce(fault, if(due_day > folder_day, 'late', 'on_time')) AS outcome,
    count(*) AS records
FROM admitted_records
GROUP BY ALL
