WITH lines AS (
    SELECT
        d.sales_order_id, d.order_qty, d.unit_price, d.unit_price_discount, d.line_total,
        h.order_date::DATE AS order_date, h.due_date::DATE AS due_date, h.ship_date::DATE AS ship_date,
        h.order_status, h.ship_method, h.customer_id, c.title, c.company_name, c.sales_person, c.email_address,
        p.product_name, p.color, p.product_size, p.list_price, k.category_name, m.model_name,
        s.city AS ship_city, b.city AS bill_city
    FROM order_detail d
    LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
    LEFT JOIN shop_customer c ON c.customer_id = h.customer_id
    LEFT JOIN street_address s ON s.address_id = h.ship_to_address_id
    LEFT JOIN street_address b ON b.address_id = h.bill_to_address_id
    LEFT JOIN product p ON p.product_id = d.product_id
    LEFT JOIN product_category k ON k.product_category_id = p.product_category_id
    LEFT JOIN product_model m ON m.product_model_id = p.product_model_id
),
profiles AS (
    SELECT {
        null_count: count(*) - count(COLUMNS(*)),
        distinct_count: count(DISTINCT COLUMNS(*)),
        min_value: min(COLUMNS(*))::VARCHAR,
        max_value: max(COLUMNS(*))::VARCHAR
    } AS "\0"
    FROM lines
)
SELECT column_name, unnest(profile)
FROM (UNPIVOT profiles ON COLUMNS(*) INTO NAME column_name VALUE profile)
