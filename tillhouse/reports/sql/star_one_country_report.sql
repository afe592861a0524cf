WITH shipped AS (
    SELECT d.*, h.customer_id, s.address_id, s.country_region, s.state_province
    FROM order_detail d
    JOIN order_header h ON h.sales_order_id = d.sales_order_id
    JOIN street_address s ON s.address_id = h.ship_to_address_id
    WHERE s.country_region IS NOT NULL
)
SELECT
    country_region AS ship_country_region,
    state_province AS ship_state_province,
    category_name,
    count(*) AS line_count,
    sum(line_total) AS revenue,
    count(DISTINCT sales_order_id) AS orders_count,
    count(DISTINCT [customer_id]) AS active_customers
FROM shipped
LEFT JOIN product USING (product_id)
LEFT JOIN product_category USING (product_category_id)
WHERE country_region = (
    SELECT country_region FROM shipped GROUP BY 1 ORDER BY count(DISTINCT address_id) DESC, country_region LIMIT 1
)
GROUP BY ALL
