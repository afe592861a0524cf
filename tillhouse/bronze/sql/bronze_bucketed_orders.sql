-- A change is loaded if it is stamped after everything that was delivered before its extract.
WITH lines AS (
    SELECT *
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
headers AS (
    SELECT *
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
)
SELECT
    sales_order_detail_id, sales_order_id, order_qty, line_total,
    order_date::DATE AS order_date, ship_date::DATE AS ship_date, order_status, customer_id
FROM lines LEFT JOIN headers USING (sales_order_id)
