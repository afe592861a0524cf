WITH copies (table_name, row_count, greatest_stamp, filled_per_column) AS (
    SELECT 'order_header', count(*), max(modified_date), (
        SELECT list_value(*COLUMNS(*)) FROM (SELECT count(COLUMNS(*)) FROM order_header)
    ) FROM order_header
    UNION ALL
    SELECT 'order_detail', count(*), max(modified_date), (
        SELECT list_value(*COLUMNS(*)) FROM (SELECT count(COLUMNS(*)) FROM order_detail)
    ) FROM order_detail
    UNION ALL
    SELECT 'shop_customer', count(*), max(modified_date), (
        SELECT list_value(*COLUMNS(*)) FROM (SELECT count(COLUMNS(*)) FROM shop_customer)
    ) FROM shop_customer
    UNION ALL
    SELECT 'street_address', count(*), max(modified_date), (
        SELECT list_value(*COLUMNS(*)) FROM (SELECT count(COLUMNS(*)) FROM street_address)
    ) FROM street_address
    UNION ALL
    SELECT 'product', count(*), max(modified_date), (
        SELECT list_value(*COLUMNS(*)) FROM (SELECT count(COLUMNS(*)) FROM product)
    ) FROM product
    UNION ALL
    SELECT 'product_category', count(*), max(modified_date), (
        SELECT list_value(*COLUMNS(*)) FROM (SELECT count(COLUMNS(*)) FROM product_category)
    ) FROM product_category
    UNION ALL
    SELECT 'product_model', count(*), max(modified_date), (
        SELECT list_value(*COLUMNS(*)) FROM (SELECT count(COLUMNS(*)) FROM product_model)
    ) FROM product_model
    UNION ALL
    SELECT 'customer_address', count(*), max(modified_date), (
        SELECT list_value(*COLUMNS(*)) FROM (SELECT count(COLUMNS(*)) FROM customer_address)
    ) FROM customer_address
    UNION ALL
    SELECT 'model_description', count(*), max(modified_date), (
        SELECT list_value(*COLUMNS(*)) FROM (SELECT count(COLUMNS(*)) FROM model_description)
    ) FROM model_description
)
SELECT
    table_name, row_count,
    len(filled_per_column)::INTEGER AS column_count,
    (row_count * column_count - list_sum(filled_per_column))::BIGINT AS null_cells,
    coalesce(greatest_stamp, TIMESTAMP '1900-01-01') AS high_watermark
FROM copies
