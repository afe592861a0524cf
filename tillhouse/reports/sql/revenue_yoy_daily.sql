WITH totals AS (
    SELECT s.country_region AS country, h.order_date::DATE AS calendar_date, sum(d.line_total) AS revenue
    FROM order_detail d
    LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
    LEFT JOIN street_address s ON s.address_id = h.ship_to_address_id
    WHERE year(h.order_date) IN (2007, 2008)
    GROUP BY ALL
),
calendar AS (SELECT DATE '2008-01-01' + days::INTEGER AS calendar_date FROM range(366) t (days))
SELECT
    g.country AS ship_country_region, calendar.calendar_date, now.revenue, prior.revenue AS previous_year_revenue,
    (coalesce(now.revenue, 0) - prior.revenue)::DOUBLE / nullif(prior.revenue, 0)::DOUBLE AS yoy_growth
FROM (SELECT DISTINCT country FROM totals) g
CROSS JOIN calendar
LEFT JOIN totals now ON now.country IS NOT DISTINCT FROM g.country AND now.calendar_date = calendar.calendar_date
LEFT JOIN totals prior
    ON prior.country IS NOT DISTINCT FROM g.country AND prior.calendar_date = calendar.calendar_date - INTERVAL 1 YEAR
