WITH periods AS (
    SELECT grain, date_trunc(grain, day)::DATE AS period_start, min(day)::DATE AS first_day, max(day)::DATE AS last_day
    FROM generate_series(DATE '2007-05-15', DATE '2008-06-15', INTERVAL 1 DAY) days (day),
        (VALUES ('year'), ('quarter'), ('month')) grains (grain)
    GROUP BY ALL
),
totals AS (
    SELECT
        grain, period_start, category_name, country_region AS ship_country_region,
        sum(line_total) FILTER (day BETWEEN first_day AND last_day) AS revenue,
        nullif(count(DISTINCT sales_order_id) FILTER (day BETWEEN first_day AND last_day), 0) AS orders_count,
        sum(line_total) FILTER (day BETWEEN first_day - INTERVAL 1 YEAR AND last_day - INTERVAL 1 YEAR)
            AS previous_year_revenue,
        sum(line_total) FILTER (day BETWEEN date_trunc('year', last_day) AND last_day) AS revenue_ytd
    FROM order_detail
    JOIN (SELECT *, order_date::DATE AS day FROM order_header) USING (sales_order_id)
    LEFT JOIN street_address ON address_id = ship_to_address_id
    LEFT JOIN product USING (product_id)
    LEFT JOIN product_category USING (product_category_id),
        periods
    WHERE online_order_flag AND day IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    (coalesce(revenue, 0) - previous_year_revenue)::DOUBLE / nullif(previous_year_revenue, 0)::DOUBLE AS yoy_growth
FROM totals
