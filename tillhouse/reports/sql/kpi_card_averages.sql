SELECT
    sum(d.line_total)::DOUBLE / nullif(count(DISTINCT d.sales_order_id), 0)::DOUBLE AS avg_order_value,
    sum(d.line_total)::DOUBLE / nullif(sum(d.order_qty), 0)::DOUBLE AS avg_selling_price,
    avg(date_diff('day', h.order_date::DATE, h.due_date::DATE)) AS avg_days_to_pay,
    avg(date_diff('day', h.order_date::DATE, h.ship_date::DATE)) AS avg_days_to_ship,
    nullif(count(DISTINCT h.customer_id), 0) AS base_customers
FROM order_detail d
LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
