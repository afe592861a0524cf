SELECT
    k.category_name,
    year(h.order_date)::INTEGER AS order_year,
    row_number() OVER (
        PARTITION BY k.category_name, order_year ORDER BY sum(d.line_total) DESC, p.product_id
    )::INTEGER AS revenue_rank,
    p.product_id, p.product_name,
    sum(d.line_total) AS revenue,
    sum(d.order_qty)::BIGINT AS quantity
FROM order_detail d
LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
LEFT JOIN product p ON p.product_id = d.product_id
LEFT JOIN product_category k ON k.product_category_id = p.product_category_id
WHERE p.product_id IS NOT NULL AND d.line_total IS NOT NULL AND h.order_date IS NOT NULL
GROUP BY k.category_name, order_year, p.product_id, p.product_name
QUALIFY revenue_rank <= 10
