SELECT *
FROM (SELECT *, NULL::INTEGER AS batch_no FROM order_header UNION ALL SELECT * FROM order_header_changes)
QUALIFY row_number() OVER (
    PARTITION BY sales_order_id ORDER BY modified_date DESC NULLS LAST, batch_no DESC NULLS LAST
) = 1
