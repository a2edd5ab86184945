-- The mart over all versions, with a struct that tells where each row comes from.
SELECT
    order_id, order_date, payment_method, order_platform, order_month, order_year,
    order_details_id, product_quantity, product_name, brand_name, product_category,
    product_price * product_quantity AS total_revenue,
    customer_id, cust_city, cust_country,
    {
        'product_seq': p.seq,
        'customer_seq': c.seq,
        'complete_on':
            greatest(o.ingestion_date, l.ingestion_date, p.ingestion_date, c.ingestion_date)
    } AS origin
FROM load_fact_orders AS o
JOIN load_fact_order_details AS l USING (order_id)
JOIN product_versions AS p USING (product_id)
JOIN customer_versions AS c ON customer_id = order_customer_id
