SELECT
    row_number() OVER (
        ORDER BY order_status NULLS FIRST, is_discounted, online_order_flag NULLS FIRST, ship_method NULLS FIRST
    ) AS flag_key,
    *
FROM (
    SELECT DISTINCT
        h.order_status, coalesce(d.unit_price_discount > 0, false) AS is_discounted, h.online_order_flag, h.ship_method
    FROM order_detail d
    LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
)
