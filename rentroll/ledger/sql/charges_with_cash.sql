-- uses: charge_facts, allocation_facts
SELECT c.*, cash.*
FROM charge_facts c, LATERAL (
    SELECT count() AS receipts, ifnull(sum(allocated_amount), 0)::DECIMAL(18, 2) AS paid
    FROM allocation_facts a
    WHERE a.charge_id = c.charge_id AND allocation_date <= '2026-06-30'
) cash
