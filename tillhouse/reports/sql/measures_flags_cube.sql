SELECT
    concat(
        1 - grouping(order_status), 1 - grouping(is_discounted),
        1 - grouping(online_order_flag), 1 - grouping(ship_method)
    ) AS grouped_by,
    order_status, is_discounted, online_order_flag, ship_method,
    count(*) AS line_count,
    sum(d.line_total) AS revenue,
    sum(d.line_total)::DOUBLE / nullif(sum(d.order_qty), 0)::DOUBLE AS avg_selling_price,
    count(DISTINCT d.sales_order_id) AS orders_count,
    sum(d.line_total)::DOUBLE / nullif(count(DISTINCT d.sales_order_id), 0)::DOUBLE AS avg_order_value
FROM (SELECT *, coalesce(unit_price_discount > 0, false) AS is_discounted FROM order_detail) d
LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
GROUP BY CUBE (order_status, is_discounted, online_order_flag, ship_method)
HAVING count(*) > 0
