SELECT
    (3 - grouping(s.country_region) - grouping(s.state_province) - grouping(s.city))::INTEGER AS depth,
    s.country_region, s.state_province, s.city,
    sum(d.line_total) AS revenue,
    count(DISTINCT d.sales_order_id) AS orders_count,
    count(DISTINCT [h.customer_id]) AS active_customers,
    sum(d.line_total)::DOUBLE / nullif(count(DISTINCT d.sales_order_id), 0)::DOUBLE AS avg_order_value
FROM order_detail d
LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
LEFT JOIN street_address s ON s.address_id = h.ship_to_address_id
GROUP BY ROLLUP (s.country_region, s.state_province, s.city)
HAVING count(*) > 0
