-- uses: charge_facts, allocation_facts, unit_dim, tenant_dim
WITH balances AS (
    SELECT day, property_id, tenant_id, day - due_date AS age,
           net_charge_amount - (SELECT ifnull(sum(allocated_amount), 0) FROM allocation_facts a
                                WHERE a.charge_id = c.charge_id AND allocation_date <= day) AS balance
    FROM charge_facts c
    SEMI JOIN unit_dim USING (unit_id, property_id)
    SEMI JOIN tenant_dim USING (tenant_id)
    JOIN (SELECT last_day(range) AS day FROM range(DATE '2023-07-01', DATE '2026-07-01', INTERVAL 1 MONTH))
      ON due_date <= day
    WHERE charge_type = 'rent'
)
SELECT day AS as_of_date, property_id,
       ['current', '1-30', '31-60', '61-90', '90+'][least((age + 29) // 30, 4) + 1] AS aging_bucket,
       count() AS charge_count, count(DISTINCT tenant_id) AS tenant_count,
       sum(balance)::DECIMAL(18, 2) AS outstanding_balance
FROM balances
WHERE balance > 0
GROUP BY ALL
