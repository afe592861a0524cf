WITH orders AS (
    SELECT
        h.sales_order_id, h.sub_total,
        count(d.sales_order_detail_id) AS line_count,
        sum(d.line_total) AS lines_total,
        h.sub_total::DECIMAL(38, 6) - sum(d.line_total) AS gap
    FROM order_header h
    LEFT JOIN order_detail d ON d.sales_order_id = h.sales_order_id
    GROUP BY h.sales_order_id, h.sub_total
)
SELECT
    count(*) AS order_count,
    count(*) FILTER (line_count = 0) AS orders_without_lines,
    count(gap) AS compared_orders,
    count(*) FILTER (abs(gap) > 0.01) AS mismatched_orders,
    max(abs(gap)) AS largest_gap,
    first(sales_order_id ORDER BY abs(gap) DESC, sales_order_id) FILTER (gap IS NOT NULL) AS worst_order_id,
    sum(gap) AS net_gap
FROM orders
