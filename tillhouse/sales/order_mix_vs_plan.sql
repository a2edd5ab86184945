WITH weights(trait, labels, parts) AS (VALUES
    ('platform', ['mobile app', 'website', 'mobile web', 'partner api'], [55, 28, 12, 5]),
    (
        'payment_method',
        ['credit card', 'debit card', 'upi', 'net banking', 'cash on delivery', 'wallet'],
        [35, 25, 22, 10, 6, 2]
    ),
    (
        'hour',
        range(24)::VARCHAR[],
        [1, 1, 1, 1, 1, 2, 4, 7, 9, 8, 7, 10, 12, 11, 9, 8, 9, 10, 13, 15, 14, 12, 8, 4]
    ),
    ('basket_size', range(1, 6)::VARCHAR[], [35, 30, 20, 10, 5]),
    ('quantity', range(1, 11)::VARCHAR[], [40, 25, 15, 8, 5, 3, 2, 1, 0.5, 0.5])
), planned AS (
    SELECT trait, unnest(labels) AS value, unnest(parts)::DOUBLE / list_sum(parts) AS share
    FROM weights
), traits(trait, label) AS (
    SELECT 'platform', orderplatform FROM first_orders
    UNION ALL SELECT 'payment_method', paymentmethod FROM first_orders
    UNION ALL SELECT 'hour', hour(orderdate)::VARCHAR FROM first_orders
    UNION ALL SELECT 'quantity', quantity::VARCHAR FROM first_lines
    UNION ALL SELECT 'basket_size', count(orderdetailid)::VARCHAR
    FROM first_orders LEFT JOIN first_lines USING (orderid) GROUP BY orderid
), counts AS (
    SELECT traits.trait, value, count(*) AS n
    FROM traits
    LEFT JOIN planned ON planned.trait = traits.trait AND value = lower(trim(label, ' '))
    GROUP BY ALL
)
SELECT
    trait, value,
    coalesce(n, 0) AS observed,
    coalesce(share, 0) AS planned_share,
    coalesce(n, 0) / sum(n) OVER (PARTITION BY trait) AS actual_share
FROM counts
FULL JOIN planned USING (trait, value)
