SELECT
    d.sales_order_id, d.sales_order_detail_id, h.order_date, h.due_date, h.ship_date,
    d.order_qty, d.unit_price, d.unit_price_discount, d.line_total,
    round_even((epoch_us(h.ship_date) - epoch_us(h.order_date)) / 86400e6, 0)::BIGINT AS days_to_ship,
    round_even((epoch_us(h.due_date) - epoch_us(h.order_date)) / 86400e6, 0)::BIGINT AS days_to_due,
    coalesce(d.unit_price_discount > 0, false) AS is_discounted,
    h.order_status, h.online_order_flag, h.ship_method,
    d.product_id, p.product_name, p.product_number, p.color,
    p.standard_cost, p.list_price, p.product_size, k.category_name, m.model_name,
    d.unit_price::DOUBLE / nullif(p.list_price, 0)::DOUBLE AS price_vs_list,
    h.customer_id,
    CASE WHEN h.sales_order_id IS NOT NULL THEN concat(c.first_name, ' ', c.last_name) END AS full_name,
    CASE c.title WHEN 'Mr.' THEN 'Male' WHEN 'Ms.' THEN 'Female' END AS gender,
    c.company_name, c.sales_person, c.email_address,
    h.ship_to_address_id, s.city AS ship_city, s.state_province AS ship_state_province,
    s.country_region AS ship_country_region,
    h.bill_to_address_id, b.city AS bill_city, b.state_province AS bill_state_province,
    b.country_region AS bill_country_region,
    TIMESTAMP '2008-08-01' AS silver_processed_date
FROM order_detail d
LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
LEFT JOIN shop_customer c ON c.customer_id = h.customer_id
LEFT JOIN street_address s ON s.address_id = h.ship_to_address_id
LEFT JOIN street_address b ON b.address_id = h.bill_to_address_id
LEFT JOIN product p ON p.product_id = d.product_id
LEFT JOIN product_category k ON k.product_category_id = p.product_category_id
LEFT JOIN product_model m ON m.product_model_id = p.product_model_id
