WITH delivered (table_name, batch_no, id, stamp) AS (
    SELECT 'order_header', NULL::INTEGER, sales_order_id, modified_date FROM order_header
    UNION ALL SELECT 'order_header', batch_no, sales_order_id, modified_date FROM order_header_changes
    UNION ALL SELECT 'order_detail', NULL::INTEGER, sales_order_detail_id, modified_date FROM order_detail
    UNION ALL SELECT 'order_detail', batch_no, sales_order_detail_id, modified_date FROM order_detail_changes
    UNION ALL SELECT 'shop_customer', NULL::INTEGER, customer_id, modified_date FROM shop_customer
    UNION ALL SELECT 'shop_customer', batch_no, customer_id, modified_date FROM customer_changes
),
runs AS (SELECT DISTINCT batch_no FROM delivered WHERE batch_no IS NOT NULL),
watermarks AS (
    SELECT runs.batch_no, t.table_name, coalesce(max(stamp), TIMESTAMP '1900-01-01') AS watermark
    FROM runs
    CROSS JOIN unnest(['order_header', 'order_detail', 'shop_customer']) t (table_name)
    LEFT JOIN delivered e ON e.table_name = t.table_name AND (e.batch_no IS NULL OR e.batch_no < runs.batch_no)
    GROUP BY ALL
),
loaded AS (
    SELECT table_name, batch_no, min(coalesce(batch_no, -1e18)) OVER (PARTITION BY table_name, id) AS first_loaded
    FROM (SELECT DISTINCT * FROM delivered)
    LEFT JOIN watermarks USING (table_name, batch_no)
    WHERE batch_no IS NULL OR stamp > watermark
),
reloaded (table_name, row_count) AS (
    SELECT 'street_address', count(*) FROM street_address
    UNION ALL SELECT 'product', count(*) FROM product
    UNION ALL SELECT 'product_category', count(*) FROM product_category
    UNION ALL SELECT 'product_model', count(*) FROM product_model
    UNION ALL SELECT 'customer_address', count(*) FROM customer_address
    UNION ALL SELECT 'model_description', count(*) FROM model_description
)
SELECT
    w.batch_no, w.table_name, 'incremental' AS load_type, watermark,
    count(*) FILTER (l.batch_no = w.batch_no AND first_loaded = w.batch_no) AS rows_inserted,
    count(*) FILTER (l.batch_no = w.batch_no AND first_loaded < w.batch_no) AS rows_updated,
    count(*) FILTER (first_loaded = coalesce(l.batch_no, -1e18) AND first_loaded <= w.batch_no) AS rows_after
FROM watermarks w
LEFT JOIN loaded l USING (table_name)
GROUP BY w.batch_no, w.table_name, watermark
UNION ALL
SELECT batch_no, table_name, 'full', NULL, row_count, 0, row_count FROM runs, reloaded
