-- A change is loaded if it is stamped after everything that was delivered before its extract.
SELECT * EXCLUDE (batch_no)
FROM (
    SELECT *, NULL::INTEGER AS batch_no FROM shop_customer WHERE modified_date > TIMESTAMP '1900-01-01'
    UNION ALL
    SELECT * FROM customer_changes later
    WHERE modified_date > greatest(
        TIMESTAMP '1900-01-01',
        (SELECT max(modified_date) FROM shop_customer),
        (SELECT max(modified_date) FROM customer_changes WHERE batch_no < later.batch_no)
    )
)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_no DESC NULLS LAST) = 1
