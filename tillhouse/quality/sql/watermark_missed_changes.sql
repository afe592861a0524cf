WITH delivered (table_name, batch_no, id, stamp) AS (
    SELECT 'order_header_changes', NULL::INTEGER, sales_order_id, modified_date FROM order_header
    UNION ALL SELECT 'order_header_changes', batch_no, sales_order_id, modified_date FROM order_header_changes
    UNION ALL SELECT 'order_detail_changes', NULL::INTEGER, sales_order_detail_id, modified_date FROM order_detail
    UNION ALL SELECT 'order_detail_changes', batch_no, sales_order_detail_id, modified_date FROM order_detail_changes
    UNION ALL SELECT 'customer_changes', NULL::INTEGER, customer_id, modified_date FROM shop_customer
    UNION ALL SELECT 'customer_changes', batch_no, customer_id, modified_date FROM customer_changes
),
extracts AS (
    SELECT
        table_name, batch_no,
        coalesce((
            SELECT max(stamp) FROM delivered
            WHERE table_name = e.table_name AND (batch_no IS NULL OR batch_no < e.batch_no)
        ), TIMESTAMP '1900-01-01') AS watermark,
        delivered_rows
    FROM (SELECT table_name, batch_no, count(*) AS delivered_rows FROM delivered GROUP BY ALL) e
)
SELECT
    table_name, batch_no, watermark, delivered_rows,
    count(*) FILTER (stamp > watermark) AS newer_rows,
    count(*) FILTER (stamp = watermark) AS tied_rows,
    count(*) FILTER (stamp < watermark) AS late_rows,
    count(*) FILTER (stamp IS NULL) AS unstamped_rows,
    delivered_rows - count(*) AS repeated_rows,
    min(stamp) FILTER (stamp < watermark) AS earliest_late_stamp
FROM extracts
JOIN (SELECT DISTINCT * FROM delivered) USING (table_name, batch_no)
GROUP BY table_name, batch_no, watermark, delivered_rows
