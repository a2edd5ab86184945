WITH winners AS (
    SELECT
        date_trunc('week', process_date)::DATE AS week_start,
        customerid,
        count(*) AS staged,
        last(coalesce(op, '') ORDER BY process_date, updated_at, seq) AS op
    FROM bronze_customers
    WHERE customerid <> ''
    GROUP BY ALL
), closings AS (
    SELECT min(later.week_start) AS week_start
    FROM winners AS version
    JOIN winners AS later USING (customerid)
    WHERE version.op IN ('I', 'U') AND later.op IN ('U', 'D')
        AND later.week_start > version.week_start
    GROUP BY customerid, version.week_start
), weeks AS (
    SELECT
        week_start,
        sum(staged)::BIGINT AS staged_rows,
        sum(staged - 1)::BIGINT AS superseded_rows,
        count(*) FILTER (op NOT IN ('I', 'U', 'D')) AS ignored_winners,
        (SELECT count(*) FROM closings WHERE week_start = winners.week_start) AS versions_closed,
        count(*) FILTER (op IN ('I', 'U')) AS versions_added
    FROM winners
    GROUP BY week_start
)
SELECT *, (sum(versions_added - versions_closed) OVER (ORDER BY week_start))::BIGINT AS active_after
FROM weeks
