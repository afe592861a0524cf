WITH targets (link_name, target_rows) AS (
    SELECT 'header', count(*) FROM order_header
    UNION ALL SELECT 'customer', count(*) FROM shop_customer
    UNION ALL SELECT 'ship_address', count(*) FROM street_address
    UNION ALL SELECT 'bill_address', count(*) FROM street_address
    UNION ALL SELECT 'product', count(*) FROM product
    UNION ALL SELECT 'category', count(*) FROM product_category
    UNION ALL SELECT 'model', count(*) FROM product_model
),
followed AS (
    SELECT d.line_total, unnest([
        {link_name: 'header', id: d.sales_order_id, found: h.sales_order_id},
        {link_name: 'customer', id: h.customer_id, found: c.customer_id},
        {link_name: 'ship_address', id: h.ship_to_address_id, found: s.address_id},
        {link_name: 'bill_address', id: h.bill_to_address_id, found: b.address_id},
        {link_name: 'product', id: d.product_id, found: p.product_id},
        {link_name: 'category', id: p.product_category_id, found: k.product_category_id},
        {link_name: 'model', id: p.product_model_id, found: m.product_model_id}
    ], recursive := true)
    FROM order_detail d
    LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
    LEFT JOIN shop_customer c ON c.customer_id = h.customer_id
    LEFT JOIN street_address s ON s.address_id = h.ship_to_address_id
    LEFT JOIN street_address b ON b.address_id = h.bill_to_address_id
    LEFT JOIN product p ON p.product_id = d.product_id
    LEFT JOIN product_category k ON k.product_category_id = p.product_category_id
    LEFT JOIN product_model m ON m.product_model_id = p.product_model_id
)
SELECT
    link_name, target_rows,
    count(found) AS matched_lines,
    count(followed.link_name) FILTER (id IS NULL) AS null_id_lines,
    count(id) FILTER (found IS NULL) AS orphan_lines,
    count(DISTINCT id) FILTER (found IS NULL) AS orphan_ids,
    sum(line_total) FILTER (id IS NOT NULL AND found IS NULL) AS orphan_revenue
FROM targets
LEFT JOIN followed USING (link_name)
GROUP BY link_name, target_rows
