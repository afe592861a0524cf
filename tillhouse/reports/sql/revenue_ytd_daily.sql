WITH totals AS (
    SELECT c.sales_person, h.order_date::DATE AS calendar_date, sum(d.line_total) AS revenue
    FROM order_detail d
    LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
    LEFT JOIN shop_customer c ON c.customer_id = h.customer_id
    WHERE h.order_date IS NOT NULL
    GROUP BY ALL
),
calendar AS (
    SELECT unnest(generate_series(
        make_date(year(min(calendar_date)), 1, 1), make_date(year(max(calendar_date)), 12, 31), INTERVAL 1 DAY
    ))::DATE AS calendar_date
    FROM totals
)
SELECT
    g.sales_person, calendar.calendar_date, revenue,
    sum(revenue) OVER (
        PARTITION BY g.sales_person, year(calendar.calendar_date) ORDER BY calendar.calendar_date
    ) AS revenue_ytd
FROM (SELECT DISTINCT sales_person FROM totals) g
CROSS JOIN calendar
LEFT JOIN totals
    ON totals.sales_person IS NOT DISTINCT FROM g.sales_person AND totals.calendar_date = calendar.calendar_date
