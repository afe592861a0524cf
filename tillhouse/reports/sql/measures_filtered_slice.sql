SELECT
    coalesce(p.color, 'Unkown') AS color,
    coalesce(p.product_size, 'Unkown') AS product_size,
    sum(d.line_total) AS revenue,
    sum(d.order_qty * p.list_price)::DECIMAL(38, 6) AS list_revenue,
    (list_revenue - coalesce(revenue, 0))::DOUBLE / nullif(list_revenue, 0)::DOUBLE AS discount_rate,
    count(DISTINCT d.sales_order_id) AS orders_count,
    count(DISTINCT [h.customer_id]) AS active_customers
FROM order_detail d
LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
LEFT JOIN shop_customer c ON c.customer_id = h.customer_id
LEFT JOIN street_address s ON s.address_id = h.ship_to_address_id
LEFT JOIN product p ON p.product_id = d.product_id
WHERE isodow(h.order_date) <= 5
  AND month(h.order_date) BETWEEN 4 AND 9
  AND c.title IN ('Ms.', 'Mrs.', 'Sra.')
  AND d.unit_price_discount > 0
  AND p.list_price >= 10
  AND s.country_region IS NOT NULL
GROUP BY 1, 2
