SELECT
    count(*) AS line_count,
    count(*) - count(d.sales_order_id) AS null_order_ids,
    count(*) - count(d.sales_order_detail_id) AS null_line_ids,
    count(*) - count(p.product_id) AS null_product_ids,
    count(*) - count(h.customer_id) AS null_customer_ids,
    count(*) - count(d.line_total) AS null_line_totals,
    count(*) - count(h.order_date) AS null_order_dates
FROM order_detail d
LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
LEFT JOIN product p ON p.product_id = d.product_id
