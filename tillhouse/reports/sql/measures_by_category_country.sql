SELECT
    k.category_name,
    s.country_region AS ship_country_region,
    sum(d.line_total) AS revenue,
    sum(d.order_qty * p.list_price)::DECIMAL(38, 6) AS list_revenue,
    coalesce(sum(d.order_qty * p.list_price)::DECIMAL(38, 6) - sum(d.line_total),
        sum(d.order_qty * p.list_price)::DECIMAL(38, 6), -sum(d.line_total)) AS discount_amount,
    discount_amount::DOUBLE / nullif(sum(d.order_qty * p.list_price), 0)::DOUBLE AS discount_rate,
    sum(d.line_total)::DOUBLE / nullif(sum(d.order_qty), 0)::DOUBLE AS avg_selling_price,
    count(DISTINCT d.sales_order_id) AS orders_count,
    sum(d.line_total)::DOUBLE / nullif(count(DISTINCT d.sales_order_id), 0)::DOUBLE AS avg_order_value,
    count(DISTINCT [h.customer_id]) AS active_customers,
    avg(date_diff('day', h.order_date::DATE, h.due_date::DATE)) AS avg_days_to_pay,
    avg(date_diff('day', h.order_date::DATE, h.ship_date::DATE)) AS avg_days_to_ship
FROM order_detail d
LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
LEFT JOIN street_address s ON s.address_id = h.ship_to_address_id
LEFT JOIN product p ON p.product_id = d.product_id
LEFT JOIN product_category k ON k.product_category_id = p.product_category_id
GROUP BY k.category_name, s.country_region
