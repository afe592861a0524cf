SELECT
    d.sales_order_detail_id, d.sales_order_id, h.order_date::DATE AS order_date,
    date_diff('day', h.order_date::DATE, h.ship_date::DATE)::INTEGER AS days_to_ship,
    d.order_qty, d.line_total,
    coalesce(d.unit_price_discount > 0, false) AS is_discounted,
    (sign(d.unit_price) * sign(p.list_price) * 0.0001
        * ((abs(d.unit_price * 20000)::HUGEINT * 10000 + abs(p.list_price * 10000)::HUGEINT)
            // nullif(abs(p.list_price * 20000)::HUGEINT, 0)))::DECIMAL(24, 4) AS price_vs_list,
    p.product_id, p.product_name, coalesce(p.color, 'Unkown') AS color, k.category_name,
    h.customer_id, c.sales_person, s.country_region AS ship_country_region
FROM order_detail d
LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
LEFT JOIN shop_customer c ON c.customer_id = h.customer_id
LEFT JOIN street_address s ON s.address_id = h.ship_to_address_id
LEFT JOIN product p ON p.product_id = d.product_id
LEFT JOIN product_category k ON k.product_category_id = p.product_category_id
