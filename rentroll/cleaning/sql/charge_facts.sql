-- uses: valid_charges, lease_facts
SELECT charge_id, property_id, unit_id, lease_id, tenant_id, charge_date, due_date, charge_type,
       amount AS charge_amount, approved_credit_amount,
       if(charge_type = 'writeoff', abs(amount), 0)::DECIMAL(18, 2) AS writeoff_amount,
       if(charge_type = 'writeoff', 0, amount - approved_credit_amount)::DECIMAL(18, 2) AS net_charge_amount,
       posted_at, source_system, source_record_id, source_loaded_at
FROM valid_charges SEMI JOIN lease_facts USING (lease_id, tenant_id, unit_id)
