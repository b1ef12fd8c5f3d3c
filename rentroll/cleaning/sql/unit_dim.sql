-- uses: property_dim
SELECT * EXCLUDE (bedrooms, bathrooms, square_feet, is_synthetic) REPLACE (trim(unit_number) AS unit_number)
FROM rental_units SEMI JOIN property_dim USING (property_id)
WHERE active_from <= ifnull(active_to, 'infinity') AND market_rent >= 0
