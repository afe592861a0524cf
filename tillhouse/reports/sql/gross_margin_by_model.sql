WITH lines AS (
    SELECT
        k.category_name, m.model_name, d.order_qty, d.line_total, d.order_qty * p.standard_cost AS cost,
        d.line_total IS NOT NULL AND cost IS NOT NULL AS costed
    FROM order_detail d
    LEFT JOIN product p ON p.product_id = d.product_id
    LEFT JOIN product_category k ON k.product_category_id = p.product_category_id
    LEFT JOIN product_model m ON m.product_model_id = p.product_model_id
)
SELECT
    category_name, model_name,
    count(*) FILTER (costed) AS costed_lines,
    count(*) FILTER (NOT costed) AS uncosted_lines,
    sum(line_total) FILTER (costed) AS revenue,
    (sum(cost) FILTER (costed))::DECIMAL(38, 6) AS total_cost,
    revenue - total_cost AS margin,
    count(*) FILTER (costed AND order_qty > 0 AND line_total < cost) AS loss_lines,
    margin::DOUBLE / nullif(revenue, 0)::DOUBLE AS margin_rate
FROM lines
GROUP BY category_name, model_name
