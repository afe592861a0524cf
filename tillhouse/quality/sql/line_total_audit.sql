WITH lines AS (
    SELECT
        line_total,
        (order_qty::DECIMAL(38, 0) * unit_price * (1 - coalesce(unit_price_discount, 0)))::DECIMAL(38, 6) AS priced
    FROM order_detail
)
SELECT
    CASE
        WHEN priced IS NULL THEN 'no_price'
        WHEN line_total IS NULL THEN 'no_total'
        WHEN abs(line_total - priced) > 0.01 THEN 'mismatch'
        ELSE 'match'
    END AS outcome,
    count(*) AS line_count,
    sum(line_total) AS revenue,
    sum(priced) AS priced_revenue
FROM lines
GROUP BY outcome
