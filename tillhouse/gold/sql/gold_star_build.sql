WITH lines AS (
    SELECT h.*, p.product_id, d.line_total, coalesce(d.unit_price_discount > 0, false) AS is_discounted
    FROM order_detail d
    LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
    LEFT JOIN product p ON p.product_id = d.product_id
),
dimensions (table_name, row_count) AS (
    SELECT 'dim_customer', count(*) FROM (SELECT DISTINCT customer_id FROM lines)
    UNION ALL SELECT 'dim_product', count(*) FROM (SELECT DISTINCT product_id FROM lines)
    UNION ALL SELECT 'dim_address', count(*) FROM (SELECT DISTINCT ship_to_address_id, bill_to_address_id FROM lines)
    UNION ALL SELECT 'dim_flags', count(*)
    FROM (SELECT DISTINCT order_status, is_discounted, online_order_flag, ship_method FROM lines)
),
calendar AS (
    SELECT unnest(generate_series(
        make_date(year(min(least(h.order_date, h.due_date, h.ship_date))), 1, 1),
        make_date(year(max(greatest(h.order_date, h.due_date, h.ship_date))), 12, 31), INTERVAL 1 DAY
    ))::DATE AS calendar_date
    FROM order_detail d
    LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
)
SELECT table_name, row_count, nullif(row_count, 0) AS max_key, NULL::DECIMAL(38, 6) AS revenue FROM dimensions
UNION ALL SELECT 'dim_date', count(*), NULL, NULL FROM calendar
UNION ALL SELECT 'silver_obt', count(*), NULL, sum(line_total) FROM lines
UNION ALL SELECT 'fact_sales', count(*), NULL, sum(line_total) FROM lines
