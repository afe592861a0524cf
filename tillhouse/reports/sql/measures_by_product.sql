SELECT
    p.product_id, p.product_name, k.category_name, m.model_name,
    sum(d.order_qty)::BIGINT AS quantity,
    sum(d.line_total) AS revenue,
    sum(d.order_qty * p.list_price)::DECIMAL(38, 6) AS list_revenue,
    coalesce(sum(d.order_qty * p.list_price)::DECIMAL(38, 6) - sum(d.line_total),
        sum(d.order_qty * p.list_price)::DECIMAL(38, 6), -sum(d.line_total)) AS discount_amount,
    discount_amount::DOUBLE / nullif(sum(d.order_qty * p.list_price), 0)::DOUBLE AS discount_rate,
    sum(d.line_total)::DOUBLE / nullif(sum(d.order_qty), 0)::DOUBLE AS avg_selling_price,
    count(DISTINCT d.sales_order_id) AS orders_count,
    count(DISTINCT [h.customer_id]) AS active_customers,
    rank() OVER (ORDER BY discount_amount DESC NULLS LAST) AS discount_rank
FROM order_detail d
LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
LEFT JOIN product p ON p.product_id = d.product_id
LEFT JOIN product_category k ON k.product_category_id = p.product_category_id
LEFT JOIN product_model m ON m.product_model_id = p.product_model_id
GROUP BY p.product_id, p.product_name, k.category_name, m.model_name
