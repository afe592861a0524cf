WITH RECURSIVE accounts AS (
    SELECT
        customer_id,
        translate(trim(email_address, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email,
        regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM shop_customer
),
to_first AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY email) AS first_id
    FROM accounts WHERE email NOT IN ('', 'none@unknown.example')
    UNION
    SELECT customer_id, min(customer_id) OVER (PARTITION BY digits) FROM accounts WHERE digits <> ''
),
links (one, other) AS (FROM to_first UNION SELECT first_id, customer_id FROM to_first),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customer_id WHERE origin < other
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_id
