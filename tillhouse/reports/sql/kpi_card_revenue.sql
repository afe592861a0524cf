SELECT
    coalesce(sum(d.order_qty * p.list_price)::DECIMAL(38, 6) - sum(d.line_total),
        sum(d.order_qty * p.list_price)::DECIMAL(38, 6), -sum(d.line_total)) AS discount_amount,
    nullif(count(DISTINCT d.sales_order_id), 0) AS orders_count,
    sum(d.order_qty * p.list_price)::DECIMAL(38, 6) AS list_revenue,
    discount_amount::DOUBLE / nullif(sum(d.order_qty * p.list_price), 0)::DOUBLE AS discount_rate,
    nullif(count(DISTINCT [h.customer_id]), 0) AS active_customers,
    sum(d.line_total) AS revenue
FROM order_detail d
LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
LEFT JOIN product p ON p.product_id = d.product_id
