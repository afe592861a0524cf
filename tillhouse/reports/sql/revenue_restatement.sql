WITH later_headers AS (
    SELECT * EXCLUDE (batch_no)
    FROM (SELECT *, NULL::INTEGER AS batch_no FROM order_header UNION ALL SELECT * FROM order_header_changes)
    WHERE sales_order_id IN (FROM order_header_keys)
    QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY batch_no DESC NULLS LAST) = 1
),
later_lines AS (
    SELECT * EXCLUDE (batch_no)
    FROM (SELECT *, NULL::INTEGER AS batch_no FROM order_detail UNION ALL SELECT * FROM order_detail_changes)
    WHERE sales_order_detail_id IN (FROM order_detail_keys)
    QUALIFY row_number() OVER (PARTITION BY sales_order_detail_id ORDER BY batch_no DESC NULLS LAST) = 1
),
placed AS (
    SELECT
        is_after, sales_order_detail_id, date_trunc('month', order_date)::DATE AS order_month, category_name,
        coalesce(line_total, 0) AS amount
    FROM (SELECT false AS is_after, * FROM order_detail UNION ALL SELECT true, * FROM later_lines)
    LEFT JOIN (SELECT false AS is_after, * FROM order_header UNION ALL SELECT true, * FROM later_headers)
        USING (is_after, sales_order_id)
    LEFT JOIN product USING (product_id)
    LEFT JOIN product_category USING (product_category_id)
),
matched AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY sales_order_detail_id) = 2 AS in_both,
        count(*) OVER (PARTITION BY sales_order_detail_id, order_month, category_name) = 2 AS stayed
    FROM placed
)
SELECT
    order_month, category_name,
    coalesce(sum(amount) FILTER (NOT is_after), 0) AS revenue_before,
    coalesce(sum(amount) FILTER (is_after AND NOT in_both), 0) AS added,
    coalesce(sum(amount) FILTER (NOT is_after AND NOT in_both), 0) AS deleted,
    coalesce(sum(amount) FILTER (is_after AND in_both AND NOT stayed), 0) AS moved_in,
    coalesce(sum(amount) FILTER (NOT is_after AND in_both AND NOT stayed), 0) AS moved_out,
    coalesce(sum(if(is_after, amount, -amount)) FILTER (stayed), 0) AS corrected,
    coalesce(sum(amount) FILTER (is_after), 0) AS revenue_after
FROM matched
GROUP BY order_month, category_name
