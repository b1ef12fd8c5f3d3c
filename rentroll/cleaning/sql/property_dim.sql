SELECT property_id, trim(property_name) AS property_name, upper(trim(market_id)) AS market_id,
       upper(trim(property_class)) AS property_class, unit_count AS stated_unit_count, active_from, active_to,
       DATE '2026-06-30' BETWEEN active_from AND ifnull(active_to, 'infinity') AS is_active,
       source_system, source_record_id, source_loaded_at
FROM rental_properties
WHERE active_from <= ifnull(active_to, 'infinity')
