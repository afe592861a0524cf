SELECT
    year(h.order_date)::INTEGER AS order_year,
    'Q' || quarter(h.order_date) AS order_quarter,
    dayname(h.order_date) AS day_name,
    sum(d.order_qty)::BIGINT AS sum_order_qty,
    sum(d.unit_price) AS sum_unit_price,
    sum(d.unit_price_discount) AS sum_unit_price_discount,
    sum(d.line_total) AS sum_line_total,
    sum(date_diff('day', h.order_date::DATE, h.ship_date::DATE))::BIGINT AS sum_days_to_ship,
    sum(date_diff('day', h.order_date::DATE, h.due_date::DATE))::BIGINT AS sum_days_to_due,
    sum((sign(d.unit_price) * sign(p.list_price) * 0.0001
        * ((abs(d.unit_price * 20000)::HUGEINT * 10000 + abs(p.list_price * 10000)::HUGEINT)
            // nullif(abs(p.list_price * 20000)::HUGEINT, 0)))::DECIMAL(24, 4)) AS sum_price_vs_list,
    count(*) AS bill_address_key_count
FROM order_detail d
LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
LEFT JOIN product p ON p.product_id = d.product_id
GROUP BY ALL
