WITH members AS (
    SELECT *, first_value(batch_no) OVER (PARTITION BY customer_id ORDER BY batch_no NULLS FIRST) AS first_batch_no
    FROM (SELECT *, NULL::INTEGER AS batch_no FROM shop_customer UNION SELECT * FROM customer_changes)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_no DESC NULLS LAST) = 1
)
SELECT
    row_number() OVER (ORDER BY first_batch_no NULLS FIRST, customer_id) AS customer_key,
    customer_id, first_batch_no, company_name, sales_person, email_address
FROM members
