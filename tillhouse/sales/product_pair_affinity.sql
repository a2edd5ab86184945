WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY productid) AS baskets
    FROM (SELECT DISTINCT orderid, productid FROM first_lines)
    WHERE orderid IS NOT NULL AND productid IS NOT NULL
)
SELECT
    a.productid AS product_a,
    b.productid AS product_b,
    count(*) AS baskets_both,
    a.baskets AS baskets_a,
    b.baskets AS baskets_b,
    count(*) / a.baskets AS confidence_ab,
    count(*) / b.baskets AS confidence_ba,
    count(*) / a.baskets * (SELECT count(DISTINCT orderid) FROM items) / b.baskets AS lift
FROM items AS a
JOIN items AS b ON a.orderid = b.orderid AND a.productid < b.productid
GROUP BY a.productid, b.productid, a.baskets, b.baskets
HAVING count(*) >= 3
