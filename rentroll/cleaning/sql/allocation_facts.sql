-- uses: payment_facts, charge_facts
SELECT payment_allocation_id, payment_id, charge_id, property_id, unit_id, lease_id, tenant_id,
       allocated_amount, allocation_date, a.source_system, a.source_record_id, a.source_loaded_at
FROM payment_allocations a
JOIN charge_facts USING (charge_id)
SEMI JOIN payment_facts USING (payment_id, property_id, tenant_id)
WHERE allocation_date IS NOT NULL AND allocated_amount >= 0
