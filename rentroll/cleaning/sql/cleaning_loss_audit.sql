-- uses: source_rows, property_dim, unit_dim, tenant_dim, vendor_dim, lease_facts, charge_facts, payment_facts
-- uses: allocation_facts, gl_facts, budget_facts, work_order_facts, status_event_facts
WITH kept(table_name, id) AS (
    SELECT 'rental_properties', property_id FROM property_dim
    UNION ALL SELECT 'rental_units', unit_id FROM unit_dim
    UNION ALL SELECT 'tenants', tenant_id FROM tenant_dim
    UNION ALL SELECT 'leases', lease_id FROM lease_facts
    UNION ALL SELECT 'charges', charge_id FROM charge_facts
    UNION ALL SELECT 'payments', payment_id FROM payment_facts
    UNION ALL SELECT 'payment_allocations', payment_allocation_id FROM allocation_facts
    UNION ALL SELECT 'gl_entries', gl_entry_id FROM gl_facts
    UNION ALL SELECT 'budgets', budget_id FROM budget_facts
    UNION ALL SELECT 'service_vendors', vendor_id FROM vendor_dim
    UNION ALL SELECT 'work_orders', work_order_id FROM work_order_facts
    UNION ALL SELECT 'work_order_status_history', status_event_id FROM status_event_facts
)
SELECT table_name, count(s.id) AS raw_rows, count(s.id) - count(DISTINCT s.id) AS repeated_rows,
       count(DISTINCT kept.id) AS kept_rows, count(DISTINCT s.id) FILTER (kept.id IS NULL) AS rejected_rows
FROM source_rows s LEFT JOIN kept USING (table_name, id)
GROUP BY table_name
