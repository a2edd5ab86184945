SELECT
    table_name, process_date, batch_id,
    count(*) AS row_count,
    count(DISTINCT nullif(id, '')) AS distinct_ids,
    min(seq) AS first_seq,
    max(seq) AS last_seq
FROM feed_rows
GROUP BY ALL
