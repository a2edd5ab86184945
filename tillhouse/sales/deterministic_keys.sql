WITH hashed AS (
    SELECT DISTINCT
        seq, orderid, productid,
        sha1(unhex('6ba7b8129dad11d180b400c04fd430c8') || encode(orderid || '|' || productid)) AS h
    FROM bronze_order_details
)
SELECT
    seq,
    orderid AS order_id,
    productid AS product_id,
    (h[:12] || '5' || h[14:16] || to_hex(('0x' || h[17])::INT % 4 + 8) || h[18:32])::UUID::VARCHAR
        AS line_key
FROM hashed
