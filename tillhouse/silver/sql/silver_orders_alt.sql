SELECT
    h.sales_order_id, h.sub_total, h.tax_amt, h.freight, h.total_due, h.order_date, h.due_date, h.ship_date,
    h.order_status, h.online_order_flag, h.ship_method, h.customer_id,
    concat(c.first_name, ' ', c.last_name) AS full_name,
    CASE c.title WHEN 'Mr.' THEN 'Male' WHEN 'Ms.' THEN 'Female' END AS gender,
    c.company_name, c.sales_person, c.email_address,
    h.ship_to_address_id, s.city AS ship_city, s.state_province AS ship_state_province,
    s.country_region AS ship_country_region,
    h.bill_to_address_id, b.city AS bill_city, b.state_province AS bill_state_province,
    b.country_region AS bill_country_region,
    round_even((epoch_us(h.ship_date) - epoch_us(h.order_date)) / 86400e6, 0)::BIGINT AS days_to_ship,
    round_even((epoch_us(h.due_date) - epoch_us(h.order_date)) / 86400e6, 0)::BIGINT AS days_to_due,
    TIMESTAMP '2008-08-01' AS silver_processed_date
FROM order_header h
LEFT JOIN shop_customer c ON c.customer_id = h.customer_id
LEFT JOIN street_address s ON s.address_id = h.ship_to_address_id
LEFT JOIN street_address b ON b.address_id = h.bill_to_address_id
