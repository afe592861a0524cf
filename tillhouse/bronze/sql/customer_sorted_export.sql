SELECT
    row_number() OVER (ORDER BY customer_id) AS sort_position,
    customer_id, title, first_name, last_name, company_name, sales_person, email_address
FROM shop_customer
