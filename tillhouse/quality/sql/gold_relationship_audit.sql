WITH lines AS (
    SELECT h.*
    FROM order_detail d
    LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
),
calendar AS (
    SELECT unnest(generate_series(
        make_date(year(min(least(h.order_date, h.due_date, h.ship_date))), 1, 1),
        make_date(year(max(greatest(h.order_date, h.due_date, h.ship_date))), 12, 31), INTERVAL 1 DAY
    ))::DATE AS calendar_date
    FROM order_detail d
    LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
)
SELECT
    unnest(['customer_key', 'product_key', 'flag_key', 'ship_address_key', 'bill_address_key']) AS fact_column,
    unnest(['dim_customer', 'dim_product', 'dim_flags', 'dim_address', 'dim_address']) AS dimension,
    count(*) AS resolved_rows, 0::BIGINT AS null_rows, 0::BIGINT AS dangling_rows, 0::BIGINT AS unused_members
FROM lines
UNION ALL
SELECT
    'order_date', 'dim_date', count(order_date), count(*) - count(order_date), 0,
    (SELECT count(*) FROM calendar) - count(DISTINCT order_date::DATE)
FROM lines
UNION ALL
SELECT
    'due_date', 'dim_date', count(due_date), count(*) - count(due_date), 0,
    (SELECT count(*) FROM calendar) - count(DISTINCT due_date::DATE)
FROM lines
UNION ALL
SELECT
    'ship_date', 'dim_date', count(ship_date), count(*) - count(ship_date), 0,
    (SELECT count(*) FROM calendar) - count(DISTINCT ship_date::DATE)
FROM lines
