-- uses: charge_facts, allocation_facts
SELECT charge_id, tenant_id, due_date,
       net_charge_amount > (SELECT ifnull(sum(allocated_amount), 0) FROM allocation_facts a
                            WHERE a.charge_id = c.charge_id AND allocation_date <= due_date + 30) AS is_late
FROM charge_facts c
WHERE charge_type = 'rent' AND net_charge_amount > 0 AND due_date BETWEEN '2026-01-01' AND '2026-05-31'
