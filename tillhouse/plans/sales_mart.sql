SELECT * EXCLUDE (origin) FROM mart_pairings
