WITH named AS (
    SELECT
        *,
        regexp_extract(file_path, '/date=(\d{4}-\d\d-\d\d)/', 1) AS folder,
        fields[list_position(header, 'orderdate')] AS placed,
        least(list_position(header, 'customerid'), list_position(header, 'ordercustomerid'))
            AS buyer
    FROM parsed_records
    WHERE starts_with(file_path, 'Bronze/orders/')
)
SELECT
    file_path,
    try_cast(folder AS DATE) AS process_date,
    fields[list_position(header, 'orderid')] AS order_id,
    fields[buyer] AS order_customer_id,
    CASE WHEN placed SIMILAR TO '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?'
        THEN try_cast(placed AS TIMESTAMP)
    END AS order_ts,
    fields[list_position(header, 'paymentmethod')] AS payment_method,
    fields[list_position(header, 'orderplatform')] AS order_platform,
    fields[list_position(header, 'order_status')] AS order_status
FROM named
