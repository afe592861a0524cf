SELECT
    d.sales_order_id, d.sales_order_detail_id,
    h.order_date::DATE AS order_date, h.due_date::DATE AS due_date, h.ship_date::DATE AS ship_date,
    d.order_qty, d.unit_price, d.unit_price_discount, d.line_total,
    date_diff('day', h.order_date::DATE, h.ship_date::DATE)::INTEGER AS days_to_ship,
    date_diff('day', h.order_date::DATE, h.due_date::DATE)::INTEGER AS days_to_due,
    coalesce(d.unit_price_discount > 0, false) AS is_discounted,
    h.order_status, h.online_order_flag, h.ship_method,
    p.product_id, p.product_name, p.product_number, coalesce(p.color, 'Unkown') AS color,
    p.standard_cost, p.list_price, coalesce(p.product_size, 'Unkown') AS product_size, k.category_name, m.model_name,
    (sign(d.unit_price) * sign(p.list_price) * 0.0001
        * ((abs(d.unit_price * 20000)::HUGEINT * 10000 + abs(p.list_price * 10000)::HUGEINT)
            // nullif(abs(p.list_price * 20000)::HUGEINT, 0)))::DECIMAL(24, 4) AS price_vs_list,
    h.customer_id,
    trim(c.first_name || ' ' || c.last_name, ' ') AS full_name,
    CASE
        WHEN c.title IN ('Mr.', 'Sr.') THEN 'Male'
        WHEN c.title IN ('Ms.', 'Mrs.', 'Sra.') THEN 'Female'
        ELSE 'Unknown'
    END AS gender,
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
