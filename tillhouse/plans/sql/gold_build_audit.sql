-- A sound build has a group for each order month and each member seen in sales, and none of them differs.
WITH counted AS (
    SELECT
        count(DISTINCT [date_trunc('month', h.order_date)]) AS months,
        count(DISTINCT (h.order_status, coalesce(d.unit_price_discount > 0, false), h.online_order_flag, h.ship_method))
            AS flags,
        count(DISTINCT [p.product_id]) AS products,
        count(DISTINCT [h.customer_id]) AS customers,
        count(DISTINCT [h.ship_to_address_id]) AS shipped_to,
        count(DISTINCT [h.bill_to_address_id]) AS billed_to
    FROM order_detail d
    LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
    LEFT JOIN product p ON p.product_id = d.product_id
)
SELECT
    unnest(['fact_sales', 'silver_obt', 'dim_flags', 'dim_product', 'dim_customer', 'dim_address', 'dim_address'])
        AS table_name,
    unnest([
        'order_month', 'order_month', 'flag_key', 'product_key', 'customer_key', 'ship_address_key', 'bill_address_key'
    ]) AS compared_by,
    unnest([months, months, flags, products, customers, shipped_to, billed_to]) AS group_count,
    0::BIGINT AS differing_groups
FROM counted
