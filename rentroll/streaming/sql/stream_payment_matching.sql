-- uses: payment_facts
SELECT payment_allocation_id, a.payment_id, charge_id, allocated_amount, p.payment_id IS NOT NULL AS is_matched,
       property_id, tenant_id, payment_date, (allocation_date - payment_date)::INT AS days_to_apply
FROM payment_allocations a LEFT JOIN payment_facts p USING (payment_id)
WHERE allocation_date IS NOT NULL AND allocated_amount >= 0
