WITH lines AS (
    SELECT * EXCLUDE (batch_no)
    FROM (SELECT *, NULL::INTEGER AS batch_no FROM order_detail UNION ALL SELECT * FROM order_detail_changes)
    QUALIFY row_number() OVER (PARTITION BY sales_order_detail_id ORDER BY batch_no DESC NULLS LAST) = 1
),
headers AS (
    SELECT * EXCLUDE (batch_no)
    FROM (SELECT *, NULL::INTEGER AS batch_no FROM order_header UNION ALL SELECT * FROM order_header_changes)
    QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY batch_no DESC NULLS LAST) = 1
),
customers AS (
    SELECT * EXCLUDE (batch_no)
    FROM (SELECT *, NULL::INTEGER AS batch_no FROM shop_customer UNION ALL SELECT * FROM customer_changes)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_no DESC NULLS LAST) = 1
)
SELECT
    d.sales_order_detail_id, d.sales_order_id, d.product_id, d.order_qty, d.line_total,
    h.order_date::DATE AS order_date, h.order_status, h.ship_method, h.customer_id,
    c.sales_person, c.email_address, s.city AS ship_city, p.product_name, k.category_name, m.model_name,
    CASE
        WHEN d.sales_order_detail_id IN (SELECT sales_order_detail_id FROM order_detail_changes) THEN 'line'
        WHEN d.sales_order_id IN (SELECT sales_order_id FROM order_header_changes) THEN 'header'
        WHEN h.customer_id IN (SELECT customer_id FROM customer_changes) THEN 'customer'
    END AS refreshed_for
FROM lines d
LEFT JOIN headers h ON h.sales_order_id = d.sales_order_id
LEFT JOIN customers c ON c.customer_id = h.customer_id
LEFT JOIN street_address s ON s.address_id = h.ship_to_address_id
LEFT JOIN product p ON p.product_id = d.product_id
LEFT JOIN product_category k ON k.product_category_id = p.product_category_id
LEFT JOIN product_model m ON m.product_model_id = p.product_model_id
