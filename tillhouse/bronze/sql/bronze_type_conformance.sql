SELECT
    sales_order_id,
    order_date::DATE AS order_date,
    order_status::BIGINT AS order_status,
    online_order_flag::VARCHAR AS online_order_flag,
    left(ship_method, 8) AS ship_method,
    customer_id,
    trunc(sub_total, 2)::DECIMAL(17, 2) AS sub_total,
    trunc(freight)::BIGINT AS freight,
    trunc(total_due, 2)::DECIMAL(17, 2) AS total_due,
    strftime(modified_date, '%Y-%m-%d %H:%M:%S')::TIMESTAMP AS modified_date
FROM order_header
