WITH newest AS (
    SELECT *, translate(trim(culture, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS culture_code
    FROM model_description
    QUALIFY row_number() OVER (
        PARTITION BY product_model_id, culture_code
        ORDER BY modified_date DESC NULLS LAST, product_description_id DESC, culture DESC
    ) = 1
)
SELECT p.product_id, n.culture_code, p.product_name, m.model_name, n.product_description_id, n.description_text
FROM product p
LEFT JOIN product_model m ON m.product_model_id = p.product_model_id
LEFT JOIN newest n ON n.product_model_id = p.product_model_id
