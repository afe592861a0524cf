WITH RECURSIVE subtrees (top, member) AS (
    SELECT product_category_id, product_category_id FROM product_category
    UNION
    SELECT top, product_category_id FROM subtrees JOIN product_category ON parent_product_category_id = member
)
SELECT
    k.product_category_id, k.category_name,
    count(DISTINCT member) AS subtree_size,
    sum(d.line_total) FILTER (member = top) AS own_revenue,
    sum(d.line_total) AS subtree_revenue,
    count(DISTINCT d.sales_order_id) AS subtree_orders
FROM product_category k
JOIN subtrees ON top = k.product_category_id
LEFT JOIN product p ON p.product_category_id = member
LEFT JOIN order_detail d ON d.product_id = p.product_id
GROUP BY k.product_category_id, k.category_name
