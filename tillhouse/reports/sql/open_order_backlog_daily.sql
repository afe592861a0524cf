WITH orders AS (
    SELECT
        h.sales_order_id, h.order_date::DATE AS placed, h.ship_date::DATE AS shipped, h.due_date::DATE AS due,
        sum(d.line_total) AS revenue
    FROM order_header h
    LEFT JOIN order_detail d ON d.sales_order_id = h.sales_order_id
    WHERE h.order_date IS NOT NULL AND coalesce(h.order_status, 0) NOT IN (4, 6)
    GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(min(placed), max(placed), INTERVAL 1 DAY))::DATE AS calendar_date FROM orders
)
SELECT
    calendar_date,
    count(sales_order_id) AS open_orders,
    coalesce(sum(revenue), 0) AS open_value,
    count(*) FILTER (due < calendar_date) AS overdue_orders
FROM calendar
LEFT JOIN orders ON placed <= calendar_date AND coalesce(shipped, DATE 'infinity') > calendar_date
GROUP BY calendar_date
