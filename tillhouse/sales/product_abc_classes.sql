WITH totals AS (
    SELECT productid, sum(revenue) AS amount FROM sold_lines GROUP BY productid HAVING amount > 0
), ranked AS (
    SELECT
        *,
        row_number() OVER best_first AS revenue_rank,
        sum(amount) OVER best_first AS so_far,
        sum(amount) OVER () AS everything
    FROM totals
    WINDOW best_first AS (ORDER BY amount DESC, productid)
)
SELECT
    productid AS product_id,
    revenue_rank,
    amount::DOUBLE AS revenue,
    so_far::DOUBLE / everything::DOUBLE AS cumulative_share,
    CASE
        WHEN (so_far - amount) * 100 < everything * 80 THEN 'A'
        WHEN (so_far - amount) * 100 < everything * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
