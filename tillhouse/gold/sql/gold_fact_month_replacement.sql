WITH lines AS (
    SELECT * EXCLUDE (batch_no)
    FROM (SELECT *, NULL::INTEGER AS batch_no FROM order_detail UNION ALL SELECT * FROM order_detail_changes)
    QUALIFY row_number() OVER (PARTITION BY sales_order_detail_id ORDER BY batch_no DESC NULLS LAST) = 1
),
headers AS (
    SELECT * EXCLUDE (batch_no)
    FROM (SELECT *, NULL::INTEGER AS batch_no FROM order_header UNION ALL SELECT * FROM order_header_changes)
    QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY batch_no DESC NULLS LAST) = 1
),
states AS (
    SELECT 'before' AS state, d.*, h.order_date
    FROM order_detail d
    LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
    UNION ALL
    SELECT 'after', d.*, h.order_date
    FROM lines d
    LEFT JOIN headers h ON h.sales_order_id = d.sales_order_id
)
SELECT
    date_trunc('month', order_date)::DATE AS order_month,
    bool_or(
        sales_order_detail_id IN (SELECT sales_order_detail_id FROM order_detail_changes)
        OR sales_order_id IN (SELECT sales_order_id FROM order_header_changes)
    ) AS touched,
    count(*) FILTER (state = 'before') AS lines_before,
    count(*) FILTER (state = 'after') AS lines_after,
    sum(line_total) FILTER (state = 'before') AS revenue_before,
    sum(line_total) FILTER (state = 'after') AS revenue_after
FROM states
GROUP BY order_month
