SELECT * EXCLUDE (specialty, is_synthetic) REPLACE (trim(vendor_name) AS vendor_name)
FROM service_vendors
WHERE active_from <= ifnull(active_to, 'infinity')
