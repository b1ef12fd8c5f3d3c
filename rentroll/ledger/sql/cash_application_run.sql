-- uses: payment_reconciliation, charge_facts, allocation_facts
WITH cash AS (
    SELECT *, sum(remainder) OVER (PARTITION BY property_id, tenant_id ORDER BY payment_date, payment_id) AS reach
    FROM (
        SELECT *, payment_amount - (
            SELECT ifnull(sum(a.allocated_amount), 0) FROM allocation_facts a WHERE a.payment_id = p.payment_id
        ) AS remainder
        FROM payment_reconciliation p
    )
    WHERE remainder > 0
),
debts AS (
    SELECT *, sum(remainder) OVER (PARTITION BY property_id, tenant_id ORDER BY due_date, charge_id) AS reach
    FROM (
        SELECT *, net_charge_amount - (
            SELECT ifnull(sum(a.allocated_amount), 0) FROM allocation_facts a WHERE a.charge_id = c.charge_id
        ) AS remainder
        FROM charge_facts c
        WHERE due_date <= '2026-06-30' AND posted_at <= '2026-06-30 23:59:59'
    )
    WHERE remainder > 0
)
SELECT payment_id, charge_id, property_id, tenant_id, lease_id,
       (least(p.reach, c.reach) - greatest(p.reach - p.remainder, c.reach - c.remainder))::DECIMAL(18, 2)
           AS allocated_amount,
       DATE '2026-06-30' AS allocation_date,
       greatest(p.reach - c.reach, 0)::DECIMAL(18, 2) AS payment_remaining,
       greatest(c.reach - p.reach, 0)::DECIMAL(18, 2) AS charge_remaining
FROM cash p JOIN debts c USING (property_id, tenant_id)
WHERE p.reach - p.remainder < c.reach AND c.reach - c.remainder < p.reach
