SELECT * EXCLUDE (is_synthetic) REPLACE (trim(tenant_name) AS tenant_name)
FROM tenants
WHERE created_date IS NOT NULL
