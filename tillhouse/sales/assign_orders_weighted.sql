WITH lots AS (
    SELECT orderid, (('0x' || md5('42:' || orderid)[:13])::BIGINT::DOUBLE + 0.5) / 2 ** 52 AS lot
    FROM first_orders
)
SELECT
    orderid AS order_id,
    CASE
        WHEN lot < 0.55 THEN 'Mobile App'
        WHEN lot < 0.55 + 0.28 THEN 'Website'
        WHEN lot < 0.55 + 0.28 + 0.12 THEN 'Mobile Web'
        ELSE 'Partner API'
    END AS label
FROM lots
