SELECT
    d.sales_order_id, d.sales_order_detail_id,
    dense_rank() OVER (ORDER BY h.customer_id NULLS FIRST) AS customer_key,
    dense_rank() OVER (
        ORDER BY h.order_status NULLS FIRST, coalesce(d.unit_price_discount > 0, false),
            h.online_order_flag NULLS FIRST, h.ship_method NULLS FIRST
    ) AS flag_key,
    dense_rank() OVER (ORDER BY p.product_id NULLS FIRST) AS product_key,
    dense_rank() OVER address_pair AS ship_address_key,
    dense_rank() OVER address_pair AS bill_address_key,
    h.order_date::DATE AS order_date, h.due_date::DATE AS due_date, h.ship_date::DATE AS ship_date,
    d.order_qty, d.unit_price, d.unit_price_discount, d.line_total,
    date_diff('day', h.order_date::DATE, h.ship_date::DATE)::INTEGER AS days_to_ship,
    date_diff('day', h.order_date::DATE, h.due_date::DATE)::INTEGER AS days_to_due,
    (sign(d.unit_price) * sign(p.list_price) * 0.0001
        * ((abs(d.unit_price * 20000)::HUGEINT * 10000 + abs(p.list_price * 10000)::HUGEINT)
            // nullif(abs(p.list_price * 20000)::HUGEINT, 0)))::DECIMAL(24, 4) AS price_vs_list,
    TIMESTAMP '2008-08-01' AS silver_processed_date,
    TIMESTAMP '2008-08-01' AS gold_processed_date,
    h.customer_id, p.product_id, h.ship_to_address_id AS ship_address_id, h.bill_to_address_id AS bill_address_id
FROM order_detail d
LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
LEFT JOIN product p ON p.product_id = d.product_id
WINDOW address_pair AS (ORDER BY h.ship_to_address_id NULLS FIRST, h.bill_to_address_id NULLS FIRST)
