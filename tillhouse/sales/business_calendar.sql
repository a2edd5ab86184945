SELECT
    orderid AS order_id,
    order_date,
    if(order_date <= '2025-01-01', 1, order_date - DATE '2025-01-01')::INT AS day_number,
    isodow(order_date) >= 6 AS is_weekend,
    day(order_date) >= 25 AS is_month_end,
    month(order_date) >= 10 AS is_holiday_season,
    if(order_date IS NULL, NULL, coalesce(factor, 1)) AS sale_factor,
    day_number % 7 = 0 AS is_new_product_day,
    day_number % 7 = 3 AS is_repricing_day
FROM first_orders
LEFT JOIN sale_days ON month_day = strftime(order_date, '%m-%d')
