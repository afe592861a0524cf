SELECT
    h.sales_order_id, h.sub_total,
    count(d.sales_order_detail_id) AS line_count,
    sum(d.line_total) AS lines_total,
    h.sub_total::DECIMAL(38, 6) - sum(d.line_total) AS gap,
    CASE
        WHEN line_count = 0 THEN 'no_lines'
        WHEN gap IS NULL THEN 'unknown'
        WHEN abs(gap) > 0.01 THEN 'mismatch'
        ELSE 'match'
    END AS outcome
FROM order_header h
LEFT JOIN order_detail d ON d.sales_order_id = h.sales_order_id
GROUP BY h.sales_order_id, h.sub_total
