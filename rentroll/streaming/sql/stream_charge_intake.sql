-- uses: valid_charges, charge_facts
SELECT DISTINCT charge_id,
       if(v.charge_id IS NULL, 'invalid', if(f.charge_id IS NULL, 'no_lease', 'accepted')) AS disposition,
       c.property_id, c.due_date, f.net_charge_amount, c.source_loaded_at
FROM charges c LEFT JOIN valid_charges v USING (charge_id) LEFT JOIN charge_facts f USING (charge_id)
