SELECT
    min(sales_order_detail_id) AS first_line_id,
    sales_order_id, product_id, order_qty, unit_price, unit_price_discount, line_total,
    count(*) AS copies,
    sum(line_total) - line_total AS repeated_revenue
FROM order_detail
GROUP BY sales_order_id, product_id, order_qty, unit_price, unit_price_discount, line_total
HAVING count(*) > 1
