WITH openings AS (
    SELECT *, [title, first_name, last_name, company_name, sales_person, email_address] AS tracked
    FROM (SELECT *, NULL::INTEGER AS batch_no FROM shop_customer UNION SELECT * FROM customer_changes)
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY batch_no NULLS FIRST)
)
SELECT
    customer_id,
    row_number() OVER in_order::INTEGER AS version_no,
    title, first_name, last_name, company_name, sales_person, email_address, modified_date,
    batch_no AS from_batch_no,
    lead(batch_no) OVER in_order AS to_batch_no,
    lead(batch_no) OVER in_order IS NULL AS is_current
FROM openings
WINDOW in_order AS (PARTITION BY customer_id ORDER BY batch_no NULLS FIRST)
