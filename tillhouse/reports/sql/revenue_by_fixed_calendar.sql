SELECT
    CASE WHEN h.order_date::DATE BETWEEN '2008-06-01' AND '2008-07-01' THEN h.order_date::DATE END AS calendar_date,
    dayname(calendar_date) AS day_name,
    isodow(calendar_date) > 5 AS is_weekend,
    count(*) AS line_count,
    sum(d.line_total) AS revenue,
    count(DISTINCT d.sales_order_id) AS orders_count
FROM order_detail d
LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
GROUP BY calendar_date
