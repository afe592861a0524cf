SELECT
    d.sales_order_detail_id, d.sales_order_id,
    d.batch_no AS line_batch_no, d.modified_date AS line_modified, d.line_total,
    h.batch_no AS header_batch_no, h.modified_date AS header_modified, h.sub_total
FROM (SELECT DISTINCT * FROM order_detail_changes) d
LEFT JOIN (SELECT DISTINCT * FROM order_header_changes) h
    ON h.sales_order_id = d.sales_order_id
    AND h.modified_date BETWEEN d.modified_date - INTERVAL 168 HOUR AND d.modified_date + INTERVAL 168 HOUR
