-- uses: charge_facts, payment_facts
WITH items AS (
    SELECT if(charge_type = 'writeoff', 'writeoff', 'charge') AS item_type, charge_id AS record_id, property_id, tenant_id,
           lease_id, due_date AS item_date, net_charge_amount - writeoff_amount AS amount, posted_at
    FROM charge_facts
    UNION ALL
    SELECT 'payment', payment_id, property_id, tenant_id, NULL, payment_date, -payment_amount, posted_at
    FROM payment_facts WHERE payment_status = 'posted'
), lines AS (
    SELECT item_type, record_id, property_id, tenant_id, lease_id, row_number() OVER account AS line_number, item_date,
           amount::DECIMAL(18, 2) AS amount, (sum(amount) OVER account)::DECIMAL(18, 2) AS running_balance
    FROM items
    WHERE property_id IS NOT NULL AND tenant_id IS NOT NULL
      AND item_date <= '2026-06-30' AND posted_at <= '2026-06-30 23:59:59'
    WINDOW account AS (
        PARTITION BY property_id, tenant_id ORDER BY item_date, item_type = 'payment', item_type, record_id
    )
), runs AS (
    SELECT *, sum((running_balance <= 0)::INT) OVER (PARTITION BY property_id, tenant_id ORDER BY line_number) AS run
    FROM lines
)
SELECT * EXCLUDE run,
       if(running_balance > 0, min(item_date) OVER (PARTITION BY property_id, tenant_id, run, running_balance > 0), NULL)
           AS owing_since
FROM runs
