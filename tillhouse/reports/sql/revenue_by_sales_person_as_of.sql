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
versions AS (
    SELECT customer_id, sales_person, TIMESTAMP '-infinity' AS valid_from, NULL::INTEGER AS batch_no FROM shop_customer
    UNION
    SELECT customer_id, sales_person, modified_date, batch_no FROM customer_changes WHERE modified_date IS NOT NULL
),
orders AS (
    SELECT
        h.sales_order_id,
        first(sales_person ORDER BY valid_from DESC, batch_no DESC) FILTER (valid_from <= order_date) AS credited,
        first(sales_person ORDER BY valid_from DESC, batch_no DESC) AS latest
    FROM headers h
    JOIN versions USING (customer_id)
    GROUP BY h.sales_order_id
)
SELECT
    credited AS credited_sales_person,
    latest AS current_sales_person,
    count(*) AS line_count,
    count(DISTINCT d.sales_order_id) AS orders_count,
    sum(d.line_total) AS revenue
FROM lines d
LEFT JOIN orders USING (sales_order_id)
GROUP BY ALL
