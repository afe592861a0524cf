SELECT
    b.country_region AS bill_country_region,
    b.state_province AS bill_state_province,
    s.country_region AS ship_country_region,
    count(*) AS line_count,
    sum(d.line_total) AS revenue,
    count(DISTINCT d.sales_order_id) AS orders_count,
    count(DISTINCT [h.customer_id]) AS active_customers,
    sum(d.line_total)::DOUBLE / nullif(count(DISTINCT d.sales_order_id), 0)::DOUBLE AS avg_order_value
FROM order_detail d
LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
LEFT JOIN street_address s ON s.address_id = h.ship_to_address_id
LEFT JOIN street_address b ON b.address_id = h.bill_to_address_id
GROUP BY b.country_region, b.state_province, s.country_region
