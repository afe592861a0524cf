WITH delivered (table_name, load_no, id, stamp, cells) AS (
    SELECT 'order_header', NULL::INTEGER, sales_order_id, modified_date, to_json(t) FROM order_header t
    UNION SELECT 'order_header', batch_no, sales_order_id, modified_date, to_json(t) FROM order_header_changes t
    UNION SELECT 'order_detail', NULL, sales_order_detail_id, modified_date, to_json(t) FROM order_detail t
    UNION SELECT 'order_detail', batch_no, sales_order_detail_id, modified_date, to_json(t) FROM order_detail_changes t
    UNION SELECT 'shop_customer', NULL, customer_id, modified_date, to_json(t) FROM shop_customer t
    UNION SELECT 'shop_customer', batch_no, customer_id, modified_date, to_json(t) FROM customer_changes t
),
widths (table_name, column_count) AS (
    SELECT 'order_header', count(*)::INTEGER FROM (DESCRIBE order_header)
    UNION ALL SELECT 'order_detail', count(*)::INTEGER FROM (DESCRIBE order_detail)
    UNION ALL SELECT 'shop_customer', count(*)::INTEGER FROM (DESCRIBE shop_customer)
),
loads AS (
    SELECT table_name, NULL::INTEGER AS load_no, NULL::TIMESTAMP AS watermark FROM widths
    UNION ALL
    SELECT later.table_name, later.load_no, coalesce(max(stamp), TIMESTAMP '1900-01-01')
    FROM (SELECT DISTINCT table_name, load_no FROM delivered WHERE load_no IS NOT NULL) later
    LEFT JOIN delivered e ON e.table_name = later.table_name AND (e.load_no IS NULL OR e.load_no < later.load_no)
    GROUP BY ALL
)
SELECT
    l.table_name, l.load_no, watermark,
    count(cells) AS row_count,
    0::BIGINT AS rows_removed,
    column_count,
    coalesce(sum(len(list_filter(json_type(cells, '$.*'), lambda kind: kind = 'NULL'))), 0)::BIGINT AS null_cells,
    coalesce(max(stamp), TIMESTAMP '1900-01-01') AS high_watermark
FROM loads l
JOIN widths USING (table_name)
LEFT JOIN delivered d
    ON d.table_name = l.table_name AND d.load_no IS NOT DISTINCT FROM l.load_no
    AND (l.load_no IS NULL OR stamp > watermark)
GROUP BY l.table_name, l.load_no, watermark, column_count
HAVING l.load_no IS NULL OR count(cells) > 0
