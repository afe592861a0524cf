WITH totals AS (
    SELECT k.category_name, date_trunc('month', h.order_date)::DATE AS month_start, sum(d.line_total) AS revenue
    FROM order_detail d
    LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
    LEFT JOIN product p ON p.product_id = d.product_id
    LEFT JOIN product_category k ON k.product_category_id = p.product_category_id
    WHERE h.order_date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(
        make_date(year(min(month_start)), 1, 1), make_date(year(max(month_start)), 12, 31), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM totals
)
SELECT
    g.category_name, calendar.month_start, now.revenue, prior.revenue AS previous_year_revenue,
    (coalesce(now.revenue, 0) - prior.revenue)::DOUBLE / nullif(prior.revenue, 0)::DOUBLE AS yoy_growth
FROM (SELECT DISTINCT category_name FROM totals) g
CROSS JOIN calendar
LEFT JOIN totals now
    ON now.category_name IS NOT DISTINCT FROM g.category_name AND now.month_start = calendar.month_start
LEFT JOIN totals prior
    ON prior.category_name IS NOT DISTINCT FROM g.category_name
    AND prior.month_start = calendar.month_start - INTERVAL 1 YEAR
