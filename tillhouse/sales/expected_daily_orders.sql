WITH steps AS (
    SELECT
        calendar_date, eligible_customers,
        floor(eligible_customers * 0.003::DOUBLE) AS plain,
        floor(plain * if(isodow(calendar_date) >= 6, 1.5, 1)) AS with_weekend,
        floor(with_weekend * if(day(calendar_date) >= 25, 1.3, 1)) AS with_month_end,
        floor(with_month_end * if(month(calendar_date) >= 10, 1.8, 1)) AS with_season,
        floor(with_season * coalesce(factor, 1)) AS with_sale
    FROM eligible_customers_by_day
    LEFT JOIN sale_days ON month_day = strftime(calendar_date, '%m-%d')
)
SELECT
    calendar_date, eligible_customers,
    greatest(with_sale, 1)::BIGINT AS expected_orders,
    (SELECT count(*) FROM first_orders WHERE order_date = calendar_date) AS actual_orders
FROM steps
