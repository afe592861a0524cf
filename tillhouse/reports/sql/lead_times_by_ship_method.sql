WITH orders AS (
    SELECT
        h.sales_order_id, h.ship_method, year(h.order_date)::INTEGER AS order_year,
        date_diff('day', h.order_date::DATE, h.ship_date::DATE) AS days,
        h.ship_date::DATE > h.due_date::DATE AS late,
        count(*) AS lines
    FROM order_header h
    JOIN order_detail d ON d.sales_order_id = h.sales_order_id
    GROUP BY ALL
)
SELECT
    ship_method, order_year,
    count(*) AS orders_count,
    count(days) AS timed_orders,
    sum(days * lines) / sum(lines) FILTER (days IS NOT NULL) AS avg_days_per_line,
    avg(days) AS avg_days_per_order,
    median(days)::DOUBLE AS median_days,
    avg(late::INTEGER) AS late_share
FROM orders
GROUP BY ALL
