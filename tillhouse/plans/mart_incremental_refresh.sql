SELECT * EXCLUDE (origin)
FROM mart_pairings
WHERE origin.complete_on = (SELECT max(process_date) FROM feed_rows)
