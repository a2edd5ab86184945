SELECT
    edit_id, customerid, name,
    coalesce(last_value(e.email IGNORE NULLS) OVER so_far, c.email) AS email,
    coalesce(last_value(e.phone IGNORE NULLS) OVER so_far, c.phone) AS phone,
    coalesce(last_value(e.address IGNORE NULLS) OVER so_far, c.address) AS address,
    coalesce(last_value(e.city IGNORE NULLS) OVER so_far, c.city) AS city,
    coalesce(last_value(e.state IGNORE NULLS) OVER so_far, c.state) AS state,
    coalesce(last_value(e.zipcode IGNORE NULLS) OVER so_far, c.zipcode) AS zipcode,
    country, signup_date,
    'U' AS op,
    edited_at AS created_at,
    edited_at AS updated_at,
    strftime(edited_at, '%Y%m%d_%H%M%S') AS batch_id,
    'profile_edit' AS source
FROM (SELECT DISTINCT * FROM profile_edits) AS e
JOIN live_customers AS c USING (customerid)
WINDOW so_far AS (PARTITION BY customerid ORDER BY edited_at, edit_id)
