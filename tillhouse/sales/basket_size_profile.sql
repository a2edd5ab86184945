WITH baskets AS (
    SELECT orderplatform, count(orderdetailid) AS basket_size, coalesce(sum(quantity), 0) AS units
    FROM first_orders
    LEFT JOIN first_lines USING (orderid)
    GROUP BY orderid, orderplatform
)
SELECT
    orderplatform AS order_platform,
    basket_size,
    count(*) AS orders,
    count(*) / sum(count(*)) OVER (PARTITION BY orderplatform) AS share,
    sum(units)::BIGINT AS units
FROM baskets
GROUP BY orderplatform, basket_size
