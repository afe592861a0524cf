SELECT
    d.sales_order_id, d.sales_order_detail_id, d.order_qty, d.unit_price, d.unit_price_discount, d.line_total,
    d.product_id, p.product_name, p.product_number, p.color,
    p.standard_cost, p.list_price, p.product_size, k.category_name, m.model_name,
    coalesce(d.unit_price_discount > 0, false) AS is_discounted,
    d.unit_price::DOUBLE / nullif(p.list_price, 0)::DOUBLE AS price_vs_list,
    TIMESTAMP '2008-08-01' AS silver_processed_date
FROM order_detail d
LEFT JOIN product p ON p.product_id = d.product_id
LEFT JOIN product_category k ON k.product_category_id = p.product_category_id
LEFT JOIN product_model m ON m.product_model_id = p.product_model_id
