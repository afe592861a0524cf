SELECT
    k.category_name,
    year(h.order_date)::INTEGER AS order_year,
    sum(d.line_total) FILTER (quarter(h.order_date) = 1) AS q1_revenue,
    sum(d.line_total) FILTER (quarter(h.order_date) = 2) AS q2_revenue,
    sum(d.line_total) FILTER (quarter(h.order_date) = 3) AS q3_revenue,
    sum(d.line_total) FILTER (quarter(h.order_date) = 4) AS q4_revenue,
    sum(d.line_total) AS year_revenue,
    year_revenue::DOUBLE / nullif(sum(sum(d.line_total)) OVER (PARTITION BY order_year), 0)::DOUBLE AS year_share
FROM order_detail d
LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
LEFT JOIN product p ON p.product_id = d.product_id
LEFT JOIN product_category k ON k.product_category_id = p.product_category_id
WHERE h.order_date IS NOT NULL
GROUP BY k.category_name, order_year
