SELECT row_number() OVER (ORDER BY product_id NULLS FIRST) AS product_key, *
FROM (
    SELECT DISTINCT
        p.product_id, p.product_name, p.product_number, coalesce(p.color, 'Unkown') AS color, p.standard_cost,
        p.list_price, coalesce(p.product_size, 'Unkown') AS product_size, k.category_name, m.model_name
    FROM order_detail d
    LEFT JOIN product p ON p.product_id = d.product_id
    LEFT JOIN product_category k ON k.product_category_id = p.product_category_id
    LEFT JOIN product_model m ON m.product_model_id = p.product_model_id
)
