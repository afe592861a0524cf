WITH lines AS (
    SELECT
        h.customer_id, h.order_date, d.line_total,
        date_trunc('month', min(h.order_date) OVER (PARTITION BY h.customer_id))::DATE AS cohort_month
    FROM order_detail d
    LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
    WHERE h.order_date IS NOT NULL AND h.customer_id IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY cohort_month)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_date::DATE)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    sum(line_total) AS revenue
FROM lines
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
