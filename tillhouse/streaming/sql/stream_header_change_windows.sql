SELECT
    time_bucket(INTERVAL 6 HOUR, modified_date) - to_hours(hours_before) AS window_start,
    window_start + INTERVAL 24 HOUR AS window_end,
    order_status,
    count(*) AS change_count,
    min(modified_date) AS first_stamp,
    max(modified_date) AS last_stamp
FROM (SELECT DISTINCT sales_order_id, modified_date, order_status FROM order_header_changes)
CROSS JOIN range(0, 24, 6) t (hours_before)
WHERE modified_date IS NOT NULL
GROUP BY window_start, order_status
