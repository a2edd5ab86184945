SELECT
    file_path,
    fields[list_position(header, 'customerid')] AS customer_id,
    fields[list_position(header, 'name')] AS name,
    fields[list_position(header, 'email')] AS email,
    fields[list_position(header, 'phone')] AS phone,
    fields[list_position(header, 'address')] AS address,
    fields[list_position(header, 'city')] AS city,
    fields[list_position(header, 'state')] AS state,
    fields[list_position(header, 'zipcode')] AS zipcode,
    fields[list_position(header, 'country')] AS country,
    try_cast(
        regexp_extract(fields[list_position(header, 'signup_date')], '^\d{4}-\d\d-\d\d$') AS DATE
    ) AS signup_date,
    fields[list_position(header, 'op')] AS op
FROM parsed_records
WHERE starts_with(file_path, 'Bronze/customers/') AND len(fields) = len(header)
