WITH lines AS (
    SELECT
        d.line_total, h.ship_method, c.sales_person,
        s.city AS ship_city, s.state_province AS ship_state_province, s.country_region AS ship_country_region,
        p.color, p.product_size, k.category_name, m.model_name
    FROM order_detail d
    LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
    LEFT JOIN shop_customer c ON c.customer_id = h.customer_id
    LEFT JOIN street_address s ON s.address_id = h.ship_to_address_id
    LEFT JOIN product p ON p.product_id = d.product_id
    LEFT JOIN product_category k ON k.product_category_id = p.product_category_id
    LEFT JOIN product_model m ON m.product_model_id = p.product_model_id
)
SELECT
    column_name, spelling,
    first_value(spelling) OVER (
        PARTITION BY
            column_name, translate(trim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        ORDER BY count(*) DESC, spelling DESC
    ) AS usual_spelling,
    count(*) AS line_count,
    sum(line_total) AS revenue
FROM (UNPIVOT lines ON COLUMNS(* EXCLUDE line_total) INTO NAME column_name VALUE spelling)
GROUP BY column_name, spelling
QUALIFY spelling <> usual_spelling
