WITH customers AS (
    SELECT h.customer_id, sum(d.line_total) AS revenue
    FROM order_detail d
    LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
    WHERE h.customer_id IS NOT NULL
    GROUP BY h.customer_id
    HAVING revenue > 0
)
SELECT
    customer_id, revenue,
    row_number() OVER best_first AS revenue_rank,
    sum(revenue) OVER best_first AS cumulative_revenue,
    sum(revenue) OVER best_first::DOUBLE / sum(revenue) OVER ()::DOUBLE AS cumulative_share
FROM customers
WINDOW best_first AS (ORDER BY revenue DESC, customer_id)
