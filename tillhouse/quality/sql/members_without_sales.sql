WITH sold AS (SELECT * FROM order_header SEMI JOIN order_detail USING (sales_order_id))
SELECT 'customer' AS entity, customer_id AS entity_id, modified_date
FROM shop_customer
ANTI JOIN sold USING (customer_id)
UNION ALL
SELECT 'address', address_id, modified_date
FROM street_address
WHERE NOT EXISTS (FROM sold WHERE ship_to_address_id = address_id)
  AND NOT EXISTS (FROM sold WHERE bill_to_address_id = address_id)
UNION ALL
SELECT 'product', product_id, modified_date
FROM product
ANTI JOIN order_detail USING (product_id)
