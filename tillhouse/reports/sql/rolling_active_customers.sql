WITH orders AS (
    SELECT d.sales_order_id, h.customer_id, h.order_date::DATE AS order_day, sum(d.line_total) AS revenue
    FROM order_detail d
    LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
    WHERE h.order_date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS calendar_date FROM orders
)
SELECT
    calendar_date,
    sum(revenue) AS revenue,
    count(sales_order_id) AS orders_count,
    count(DISTINCT [customer_id]) FILTER (sales_order_id IS NOT NULL) AS active_customers
FROM calendar
LEFT JOIN orders ON order_day BETWEEN calendar_date - 27 AND calendar_date
GROUP BY calendar_date
