SELECT *
FROM (SELECT *, NULL::INTEGER AS batch_no FROM order_detail UNION ALL SELECT * FROM order_detail_changes)
QUALIFY row_number() OVER (PARTITION BY sales_order_detail_id ORDER BY batch_no DESC NULLS LAST) = 1
