WITH manifest (table_name, key_column) AS (
    VALUES
        ('order_header', 'sales_order_id'),
        ('order_detail', 'sales_order_detail_id'),
        ('shop_customer', 'customer_id'),
        ('street_address', 'address_id'),
        ('product', 'product_id'),
        ('product_category', 'product_category_id'),
        ('product_model', 'product_model_id'),
        ('customer_address', 'customer_id'),
        ('model_description', 'product_model_id')
),
per_key (table_name, copies) AS (
    SELECT 'order_header', count(*) FROM order_header GROUP BY sales_order_id
    UNION ALL SELECT 'order_detail', count(*) FROM order_detail GROUP BY sales_order_detail_id
    UNION ALL SELECT 'shop_customer', count(*) FROM shop_customer GROUP BY customer_id
    UNION ALL SELECT 'street_address', count(*) FROM street_address GROUP BY address_id
    UNION ALL SELECT 'product', count(*) FROM product GROUP BY product_id
    UNION ALL SELECT 'product_category', count(*) FROM product_category GROUP BY product_category_id
    UNION ALL SELECT 'product_model', count(*) FROM product_model GROUP BY product_model_id
    UNION ALL SELECT 'customer_address', count(*) FROM customer_address GROUP BY customer_id
    UNION ALL SELECT 'model_description', count(*) FROM model_description GROUP BY product_model_id
)
SELECT
    table_name, key_column,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    count(copies) AS key_count,
    count(*) FILTER (copies > 1) AS repeated_keys,
    coalesce(max(copies), 0) AS max_rows_per_key,
    row_count - key_count AS rows_lost,
    rows_lost = 0 AS upsert_safe
FROM manifest
LEFT JOIN per_key USING (table_name)
GROUP BY table_name, key_column
