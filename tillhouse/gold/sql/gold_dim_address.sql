SELECT row_number() OVER (ORDER BY ship_address_id NULLS FIRST, bill_address_id NULLS FIRST) AS address_key, *
FROM (
    SELECT DISTINCT
        h.ship_to_address_id AS ship_address_id, s.city AS ship_city, s.state_province AS ship_state_province,
        s.country_region AS ship_country_region,
        h.bill_to_address_id AS bill_address_id, b.city AS bill_city, b.state_province AS bill_state_province,
        b.country_region AS bill_country_region
    FROM order_detail d
    LEFT JOIN order_header h ON h.sales_order_id = d.sales_order_id
    LEFT JOIN street_address s ON s.address_id = h.ship_to_address_id
    LEFT JOIN street_address b ON b.address_id = h.bill_to_address_id
)
