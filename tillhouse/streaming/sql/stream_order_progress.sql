WITH versions AS (
    SELECT
        *,
        row_number() OVER in_order > 1 AND order_status IS DISTINCT FROM lag(order_status) OVER in_order AS moved,
        ship_date IS NULL AND count(ship_date) OVER in_order > 0 AS withdrawn
    FROM (SELECT DISTINCT * FROM order_header_changes)
    WINDOW in_order AS (PARTITION BY sales_order_id ORDER BY batch_no)
)
SELECT
    sales_order_id,
    count(*)::INTEGER AS version_count,
    first(order_status ORDER BY batch_no) AS first_status,
    last(order_status ORDER BY batch_no) AS last_status,
    (count(*) FILTER (moved))::INTEGER AS status_changes,
    min(batch_no) FILTER (ship_date IS NOT NULL) AS shipped_batch_no,
    bool_or(withdrawn) AS ship_date_withdrawn
FROM versions
GROUP BY sales_order_id
