SELECT
    h.customer_id, c.company_name, c.sales_person,
    sum(d.line_total) AS revenue,
    coalesce(sum(d.order_qty * p.list_price)::DECIMAL(38, 6) - sum(d.line_total),
        sum(d.order_qty * p.list_price)::DECIMAL(38, 6), -sum(d.line_total)) AS discount_amount,
    count(DISTINCT d.sales_order_id) AS orders_count,
    sum(d.line_total)::DOUBLE / nullif(count(DISTINCT d.sales_order_id), 0)::DOUBLE AS avg_order_value,
    avg(date_diff('day', h.order_date::DATE, h.due_date::DATE)) AS avg_days_to_pay,
    avg(date_diff('day', h.order_date::DATE, h.ship_date::DATE)) AS avg_days_to_ship,
    min(h.order_date)::DATE AS first_order_date,
    max(h.order_date)::DATE AS last_order_date
FROM order_detail d
LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
LEFT JOIN shop_customer c ON c.customer_id = h.customer_id
LEFT JOIN product p ON p.product_id = d.product_id
GROUP BY h.customer_id, c.company_name, c.sales_person
