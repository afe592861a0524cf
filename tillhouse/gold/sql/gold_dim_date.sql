SELECT
    calendar_date,
    year(calendar_date)::INTEGER AS year,
    month(calendar_date)::INTEGER AS month,
    monthname(calendar_date) AS month_name,
    'Q' || quarter(calendar_date) AS quarter,
    day(calendar_date)::INTEGER AS day,
    dayname(calendar_date) AS day_name,
    isodow(calendar_date) > 5 AS is_weekend
FROM (
    SELECT unnest(generate_series(
        make_date(year(min(least(h.order_date, h.due_date, h.ship_date))), 1, 1),
        make_date(year(max(greatest(h.order_date, h.due_date, h.ship_date))), 12, 31), INTERVAL 1 DAY
    ))::DATE AS calendar_date
    FROM order_detail d
    LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
)
