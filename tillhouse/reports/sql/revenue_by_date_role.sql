WITH roles AS (
    SELECT
        d.sales_order_id, d.line_total,
        unnest(['ordered', 'shipped', 'due']) AS role,
        unnest([h.order_date, h.ship_date, h.due_date]) AS role_date
    FROM order_detail d
    LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
)
SELECT
    date_trunc('month', role_date)::DATE AS month_start,
    sum(line_total) FILTER (role = 'ordered') AS ordered_revenue,
    sum(line_total) FILTER (role = 'shipped') AS shipped_revenue,
    sum(line_total) FILTER (role = 'due') AS due_revenue,
    nullif(count(DISTINCT sales_order_id) FILTER (role = 'ordered'), 0) AS ordered_orders,
    nullif(count(DISTINCT sales_order_id) FILTER (role = 'shipped'), 0) AS shipped_orders,
    nullif(count(DISTINCT sales_order_id) FILTER (role = 'due'), 0) AS due_orders
FROM roles
GROUP BY month_start
