-- Amounts are whole millionths here, because DuckDB would divide decimals as doubles.
WITH quarters AS (
    SELECT
        date_trunc('quarter', order_date)::DATE AS quarter_start, product_id,
        coalesce(sum((line_total * 1000000)::HUGEINT), 0) AS r, coalesce(sum(order_qty), 0) AS q
    FROM order_detail JOIN order_header USING (sales_order_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT
        coalesce(n.quarter_start, (e.quarter_start + INTERVAL 1 YEAR)::DATE) AS quarter_start,
        coalesce(n.product_id, e.product_id) AS product_id,
        n.r, e.r AS r0, nullif(e.q, 0) AS q0, (n.q - e.q) * e.r AS moved
    FROM quarters n
    FULL JOIN quarters e
        ON n.quarter_start = e.quarter_start + INTERVAL 1 YEAR AND n.product_id IS NOT DISTINCT FROM e.product_id
),
categories AS (
    SELECT
        quarter_start, category_name,
        coalesce(sum(r0), 0) AS earlier,
        coalesce(sum(sign(moved) * sign(q0) * ((2 * abs(moved) + abs(q0)) // (2 * abs(q0)))), 0) AS volume,
        coalesce(sum(r) FILTER (r0 IS NULL), 0) AS gained,
        coalesce(sum(r0) FILTER (r IS NULL), 0) AS lost,
        coalesce(sum(r), 0) AS later
    FROM compared
    LEFT JOIN product USING (product_id)
    LEFT JOIN product_category USING (product_category_id)
    WHERE quarter_start <= (SELECT max(quarter_start) FROM quarters)
    GROUP BY ALL
)
SELECT quarter_start, category_name, (COLUMNS(* EXCLUDE (quarter_start, category_name)) * 0.000001)::DECIMAL(38, 6)
FROM (
    SELECT
        quarter_start, category_name,
        earlier::DECIMAL(31, 0) AS previous_year_revenue,
        (later - earlier - volume - gained + lost)::DECIMAL(31, 0) AS price_effect,
        volume::DECIMAL(31, 0) AS volume_effect,
        gained::DECIMAL(31, 0) AS gained,
        lost::DECIMAL(31, 0) AS lost,
        later::DECIMAL(31, 0) AS revenue
    FROM categories
)
