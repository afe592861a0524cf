WITH totals AS (
    SELECT h.customer_id, year(h.order_date)::INTEGER AS yr, quarter(h.order_date) AS qtr, sum(d.line_total) AS amount
    FROM order_detail d
    LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
    WHERE h.order_date IS NOT NULL AND h.customer_id IS NOT NULL
    GROUP BY ALL
),
quarters AS (SELECT DISTINCT customer_id, yr, unnest([1, 2, 3, 4]) AS qtr FROM totals)
SELECT
    q.customer_id, q.yr AS order_year, 'Q' || q.qtr AS order_quarter,
    sum(amount) FILTER (t.yr = q.yr AND t.qtr = q.qtr) AS revenue,
    sum(amount) FILTER (t.yr = q.yr AND t.qtr <= q.qtr) AS revenue_ytd,
    sum(amount) FILTER (t.yr = q.yr - 1 AND t.qtr = q.qtr) AS previous_year_revenue,
    sum(amount) FILTER (t.yr = q.yr - 1 AND t.qtr <= q.qtr) AS previous_year_ytd,
    (coalesce(revenue, 0) - previous_year_revenue)::DOUBLE / nullif(previous_year_revenue, 0)::DOUBLE AS yoy_growth
FROM quarters q
JOIN totals t ON t.customer_id = q.customer_id
GROUP BY q.customer_id, q.yr, q.qtr
