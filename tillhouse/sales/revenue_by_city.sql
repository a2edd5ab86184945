WITH cities AS (
    SELECT
        nullif(lower(trim(country, ' ')), '') AS cust_country,
        nullif(lower(trim(city, ' ')), '') AS cust_city,
        count(DISTINCT customerid) AS buyers,
        count(DISTINCT orderid) AS orders,
        sum(revenue) AS amount
    FROM sold_lines
    JOIN known_customers USING (customerid)
    GROUP BY ALL
)
SELECT
    cust_country, cust_city, buyers, orders,
    amount::DOUBLE AS revenue,
    revenue / nullif(sum(amount) OVER (PARTITION BY cust_country), 0)::DOUBLE AS country_share,
    (rank() OVER (PARTITION BY cust_country ORDER BY amount DESC))::INT AS city_rank
FROM cities
