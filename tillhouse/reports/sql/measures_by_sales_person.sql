SELECT
    c.sales_person,
    sum(d.line_total) FILTER (year(h.order_date) = 2008) AS revenue,
    count(DISTINCT d.sales_order_id) FILTER (year(h.order_date) = 2008) AS orders_count,
    count(DISTINCT [h.customer_id]) FILTER (year(h.order_date) = 2008) AS active_customers,
    nullif(count(DISTINCT h.customer_id), 0) AS base_customers,
    active_customers / base_customers AS active_share
FROM order_detail d
LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
LEFT JOIN shop_customer c ON c.customer_id = h.customer_id
GROUP BY c.sales_person
HAVING orders_count > 0
