-- uses: property_dim, unit_dim, tenant_dim, vendor_dim, lease_facts, charge_facts, payment_facts
-- uses: allocation_facts, gl_facts, budget_facts, work_order_facts, status_event_facts
SELECT 'rental_properties' AS table_name, property_id AS record_id,
       if(active_from IS NULL, 'missing_value', 'reversed_dates') AS reason, COLUMNS('^source_')
FROM rental_properties ANTI JOIN property_dim USING (property_id)
UNION
SELECT 'rental_units', unit_id, CASE
    WHEN active_from IS NULL OR market_rent IS NULL THEN 'missing_value'
    WHEN market_rent < 0 THEN 'out_of_range'
    WHEN active_to < active_from THEN 'reversed_dates'
    WHEN property_id IN (SELECT property_id FROM rental_properties) THEN 'rejected_parent'
    ELSE 'missing_parent' END, COLUMNS('^source_')
FROM rental_units ANTI JOIN unit_dim USING (unit_id)
UNION
SELECT 'tenants', tenant_id, 'missing_value', COLUMNS('^source_') FROM tenants ANTI JOIN tenant_dim USING (tenant_id)
UNION
SELECT 'leases', lease_id, CASE
    WHEN lease_start_date IS NULL OR lease_end_date IS NULL OR monthly_rent IS NULL THEN 'missing_value'
    WHEN monthly_rent < 0 THEN 'out_of_range'
    WHEN lease_end_date < lease_start_date OR move_out_date < move_in_date THEN 'reversed_dates'
    ELSE 'overlapping_lease' END, COLUMNS('^source_')
FROM leases ANTI JOIN lease_facts USING (lease_id)
UNION
SELECT 'charges', charge_id, CASE
    WHEN charge_date IS NULL OR due_date IS NULL OR posted_at IS NULL OR amount IS NULL
      OR approved_credit_amount IS NULL THEN 'missing_value'
    WHEN approved_credit_amount NOT BETWEEN 0 AND abs(amount)
      OR (amount < 0 AND lower(trim(charge_type)) IS DISTINCT FROM 'writeoff') THEN 'out_of_range'
    WHEN lease_id IN (SELECT lease_id FROM lease_facts) THEN 'parent_mismatch'
    WHEN lease_id IN (SELECT lease_id FROM leases) THEN 'rejected_parent'
    ELSE 'missing_parent' END, COLUMNS('^source_')
FROM charges ANTI JOIN charge_facts USING (charge_id)
UNION
SELECT 'payments', payment_id, if(payment_date IS NULL OR amount IS NULL, 'missing_value', 'out_of_range'),
       COLUMNS('^source_')
FROM payments ANTI JOIN payment_facts USING (payment_id)
UNION
SELECT 'payment_allocations', payment_allocation_id, CASE
    WHEN allocation_date IS NULL OR allocated_amount IS NULL THEN 'missing_value'
    WHEN allocated_amount < 0 THEN 'out_of_range'
    WHEN payment_id IN (SELECT payment_id FROM payment_facts) AND charge_id IN (SELECT charge_id FROM charge_facts)
        THEN 'parent_mismatch'
    WHEN payment_id IN (SELECT payment_id FROM payments) AND charge_id IN (SELECT charge_id FROM charges)
        THEN 'rejected_parent'
    ELSE 'missing_parent' END, COLUMNS('^source_')
FROM payment_allocations ANTI JOIN allocation_facts USING (payment_allocation_id)
UNION
SELECT 'gl_entries', gl_entry_id, CASE
    WHEN journal_id IS NULL OR posting_date IS NULL OR debit_amount IS NULL OR credit_amount IS NULL
        THEN 'missing_value'
    WHEN debit_amount < 0 OR credit_amount < 0 THEN 'out_of_range'
    ELSE 'excluded_journal' END, COLUMNS('^source_')
FROM gl_entries ANTI JOIN gl_facts USING (gl_entry_id)
UNION
SELECT 'budgets', budget_id, if(budget_month IS NULL OR budget_amount IS NULL, 'missing_value', 'out_of_range'),
       COLUMNS('^source_')
FROM budgets ANTI JOIN budget_facts USING (budget_id)
UNION
SELECT 'service_vendors', vendor_id, if(active_from IS NULL, 'missing_value', 'reversed_dates'), COLUMNS('^source_')
FROM service_vendors ANTI JOIN vendor_dim USING (vendor_id)
UNION
SELECT 'work_orders', work_order_id, CASE
    WHEN opened_at IS NULL OR labor_cost IS NULL OR material_cost IS NULL OR vendor_cost IS NULL THEN 'missing_value'
    WHEN least(labor_cost, material_cost, vendor_cost) < 0 THEN 'out_of_range'
    WHEN least(first_response_at, closed_at) < opened_at THEN 'reversed_dates'
    WHEN vendor_id IN (SELECT vendor_id FROM service_vendors) THEN 'rejected_parent'
    ELSE 'missing_parent' END, COLUMNS('^source_')
FROM work_orders ANTI JOIN work_order_facts USING (work_order_id)
UNION
SELECT 'work_order_status_history', status_event_id, CASE
    WHEN event_at IS NULL OR event_sequence IS NULL THEN 'missing_value'
    WHEN event_sequence < 1 THEN 'out_of_range'
    WHEN work_order_id IN (SELECT work_order_id FROM work_order_facts) THEN 'before_opening'
    WHEN work_order_id IN (SELECT work_order_id FROM work_orders) THEN 'rejected_parent'
    ELSE 'missing_parent' END, COLUMNS('^source_')
FROM work_order_status_history ANTI JOIN status_event_facts USING (status_event_id)
