SELECT 'rental_properties' AS table_name, property_id AS id, source_loaded_at FROM rental_properties
UNION ALL SELECT 'rental_units', unit_id, source_loaded_at FROM rental_units
UNION ALL SELECT 'tenants', tenant_id, source_loaded_at FROM tenants
UNION ALL SELECT 'leases', lease_id, source_loaded_at FROM leases
UNION ALL SELECT 'charges', charge_id, source_loaded_at FROM charges
UNION ALL SELECT 'payments', payment_id, source_loaded_at FROM payments
UNION ALL SELECT 'payment_allocations', payment_allocation_id, source_loaded_at FROM payment_allocations
UNION ALL SELECT 'gl_entries', gl_entry_id, source_loaded_at FROM gl_entries
UNION ALL SELECT 'budgets', budget_id, source_loaded_at FROM budgets
UNION ALL SELECT 'service_vendors', vendor_id, source_loaded_at FROM service_vendors
UNION ALL SELECT 'work_orders', work_order_id, source_loaded_at FROM work_orders
UNION ALL SELECT 'work_order_status_history', status_event_id, source_loaded_at FROM work_order_status_history
-- A row without an id for each source, so that an empty one is still named.
UNION ALL SELECT unnest([
    'rental_properties', 'rental_units', 'tenants', 'leases', 'charges', 'payments', 'payment_allocations',
    'gl_entries', 'budgets', 'service_vendors', 'work_orders', 'work_order_status_history'
]), NULL, NULL
