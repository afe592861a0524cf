SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST) AS customer_key, *
FROM (
    SELECT DISTINCT
        h.customer_id,
        trim(c.first_name || ' ' || c.last_name, ' ') AS full_name,
        CASE
            WHEN c.title IN ('Mr.', 'Sr.') THEN 'Male'
            WHEN c.title IN ('Ms.', 'Mrs.', 'Sra.') THEN 'Female'
            ELSE 'Unknown'
        END AS gender,
        c.company_name, c.sales_person, c.email_address
    FROM order_detail d
    LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
    LEFT JOIN shop_customer c ON c.customer_id = h.customer_id
)
