WITH compared AS (
    SELECT
        CASE
            WHEN c.title IN ('Mr.', 'Sr.') THEN 'Male'
            WHEN c.title IN ('Ms.', 'Mrs.', 'Sra.') THEN 'Female'
            ELSE 'Unknown'
        END IS DISTINCT FROM CASE c.title WHEN 'Mr.' THEN 'Male' WHEN 'Ms.' THEN 'Female' END AS gender,
        trim(c.first_name || ' ' || c.last_name, ' ') IS DISTINCT FROM
            CASE WHEN h.sales_order_id IS NOT NULL THEN concat(c.first_name, ' ', c.last_name) END AS full_name,
        date_diff('day', h.order_date::DATE, h.ship_date::DATE) IS DISTINCT FROM
            round_even((epoch_us(h.ship_date) - epoch_us(h.order_date)) / 86400e6, 0)::BIGINT AS days_to_ship,
        date_diff('day', h.order_date::DATE, h.due_date::DATE) IS DISTINCT FROM
            round_even((epoch_us(h.due_date) - epoch_us(h.order_date)) / 86400e6, 0)::BIGINT AS days_to_due,
        p.color IS NULL AS color,
        p.product_size IS NULL AS product_size,
        p.product_id IS DISTINCT FROM d.product_id AS product_id
    FROM order_detail d
    LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
    LEFT JOIN shop_customer c ON c.customer_id = h.customer_id
    LEFT JOIN product p ON p.product_id = d.product_id
),
counts AS (SELECT count(*) AS line_count, count(nullif(COLUMNS(*), false)) AS "\0" FROM compared)
SELECT column_name, line_count, differing_lines
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE line_count) INTO NAME column_name VALUE differing_lines)
