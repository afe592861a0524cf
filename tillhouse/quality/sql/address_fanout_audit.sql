SELECT
    h.ship_to_address_id, h.bill_to_address_id,
    count(*) OVER (PARTITION BY h.ship_to_address_id) * count(*) OVER (PARTITION BY h.bill_to_address_id) AS copies,
    count(*) AS line_count,
    sum(d.line_total) AS revenue,
    (revenue * copies)::DECIMAL(38, 6) AS inflated_revenue
FROM order_detail d
LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
GROUP BY h.ship_to_address_id, h.bill_to_address_id
QUALIFY copies > 1
