SELECT
    d.sales_order_detail_id, d.sales_order_id, d.product_id, d.line_total,
    concat_ws(
        ',',
        CASE WHEN p.product_id IS NULL THEN 'product' END,
        CASE WHEN h.customer_id IS NULL THEN 'customer' END,
        CASE WHEN d.line_total IS NULL THEN 'line_total' END,
        CASE WHEN h.order_date IS NULL THEN 'order_date' END
    ) AS reasons
FROM order_detail d
LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
LEFT JOIN product p ON p.product_id = d.product_id
WHERE reasons <> ''
