SELECT
    floor(10 * (sign(d.unit_price) * sign(p.list_price) * 0.0001
        * ((abs(d.unit_price * 20000)::HUGEINT * 10000 + abs(p.list_price * 10000)::HUGEINT)
            // nullif(abs(p.list_price * 20000)::HUGEINT, 0)))::DECIMAL(24, 4))::BIGINT * 10 AS price_band,
    coalesce(d.unit_price_discount > 0, false) AS is_discounted,
    count(*) AS line_count,
    sum(d.line_total) AS revenue,
    sum(d.order_qty * d.unit_price)::DECIMAL(38, 6) - revenue AS stated_discount,
    sum(d.order_qty * (p.list_price - d.unit_price))::DECIMAL(38, 6) AS list_gap,
    stated_discount + list_gap AS discount_amount
FROM order_detail d
LEFT JOIN product p ON p.product_id = d.product_id
WHERE p.list_price > 0 AND d.order_qty IS NOT NULL AND d.unit_price IS NOT NULL AND d.line_total IS NOT NULL
GROUP BY price_band, is_discounted
