SELECT *
FROM (
    SELECT
        sales_order_id, customer_id, ship_to_address_id, bill_to_address_id,
        ship_to_address_id IS NOT NULL AND NOT EXISTS (
            FROM customer_address WHERE customer_id = h.customer_id AND address_id = h.ship_to_address_id
        ) AS ship_unlisted,
        bill_to_address_id IS NOT NULL AND NOT EXISTS (
            FROM customer_address WHERE customer_id = h.customer_id AND address_id = h.bill_to_address_id
        ) AS bill_unlisted,
        (SELECT count(*) FROM customer_address WHERE customer_id = h.customer_id) AS addresses_on_file
    FROM order_header h
    WHERE customer_id IS NOT NULL
)
WHERE ship_unlisted OR bill_unlisted
