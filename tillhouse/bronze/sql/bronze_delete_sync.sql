WITH headers AS (
    SELECT * EXCLUDE (batch_no)
    FROM (
        SELECT *, NULL::INTEGER AS batch_no FROM order_header
        UNION ALL
        SELECT * FROM order_header_changes later
        WHERE modified_date > greatest(
            (SELECT coalesce(max(modified_date), TIMESTAMP '1900-01-01') FROM order_header),
            (SELECT max(modified_date) FROM order_header_changes WHERE batch_no < later.batch_no)
        )
    )
    QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY batch_no DESC NULLS LAST) = 1
),
lines AS (
    SELECT * EXCLUDE (batch_no)
    FROM (
        SELECT *, NULL::INTEGER AS batch_no FROM order_detail
        UNION ALL
        SELECT * FROM order_detail_changes later
        WHERE modified_date > greatest(
            (SELECT coalesce(max(modified_date), TIMESTAMP '1900-01-01') FROM order_detail),
            (SELECT max(modified_date) FROM order_detail_changes WHERE batch_no < later.batch_no)
        )
    )
    QUALIFY row_number() OVER (PARTITION BY sales_order_detail_id ORDER BY batch_no DESC NULLS LAST) = 1
),
customers AS (
    SELECT * EXCLUDE (batch_no)
    FROM (
        SELECT *, NULL::INTEGER AS batch_no FROM shop_customer
        UNION ALL
        SELECT * FROM customer_changes later
        WHERE modified_date > greatest(
            (SELECT coalesce(max(modified_date), TIMESTAMP '1900-01-01') FROM shop_customer),
            (SELECT max(modified_date) FROM customer_changes WHERE batch_no < later.batch_no)
        )
    )
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_no DESC NULLS LAST) = 1
),
loaded (table_name, row_id, modified_date, is_loaded) AS (
    SELECT 'order_header', sales_order_id, modified_date, true FROM headers
    UNION ALL SELECT 'order_detail', sales_order_detail_id, modified_date, true FROM lines
    UNION ALL SELECT 'shop_customer', customer_id, modified_date, true FROM customers
),
listed (table_name, row_id, is_listed) AS (
    SELECT 'order_header', sales_order_id, true FROM order_header_keys
    UNION SELECT 'order_detail', sales_order_detail_id, true FROM order_detail_keys
    UNION SELECT 'shop_customer', customer_id, true FROM customer_keys
)
SELECT
    table_name, row_id,
    CASE WHEN is_loaded AND is_listed THEN 'kept' WHEN is_loaded THEN 'deleted' ELSE 'missing' END AS outcome,
    modified_date
FROM loaded FULL JOIN listed USING (table_name, row_id)
