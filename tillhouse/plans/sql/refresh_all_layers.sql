WITH lines AS (
    -- A change is loaded if it is stamped after everything that was delivered before its extract.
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
headers AS (
    -- A change is loaded if it is stamped after everything that was delivered before its extract.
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
customers AS (
    -- A change is loaded if it is stamped after everything that was delivered before its extract.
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
)
SELECT
    date_trunc('month', h.order_date)::DATE AS order_month,
    k.category_name,
    count(*) AS line_count,
    sum(d.line_total) AS revenue,
    sum(d.order_qty * p.list_price)::DECIMAL(38, 6) AS list_revenue,
    count(DISTINCT d.sales_order_id) AS orders_count,
    count(DISTINCT [h.customer_id]) AS active_customers,
    count(DISTINCT c.sales_person) AS sales_people
FROM lines d
LEFT JOIN headers h ON h.sales_order_id = d.sales_order_id
LEFT JOIN customers c ON c.customer_id = h.customer_id
LEFT JOIN product p ON p.product_id = d.product_id
LEFT JOIN product_category k ON k.product_category_id = p.product_category_id
GROUP BY ALL
