-- uses: monthly_collections
WITH early_cash AS (
    FROM allocation_facts a
    SEMI JOIN payment_facts p ON p.payment_id = a.payment_id AND p.source_loaded_at < '2026-06-01'
    WHERE a.source_loaded_at < '2026-06-01' AND allocation_date <= '2026-06-30'
),
first_load AS (
    SELECT c.property_id, date_trunc('month', due_date)::DATE AS performance_month,
           count(DISTINCT charge_id) AS charges_then, count(payment_allocation_id) AS allocations_then
    FROM charge_facts c LEFT JOIN early_cash USING (charge_id)
    WHERE c.source_loaded_at < '2026-06-01' AND charge_type <> 'writeoff'
      AND due_date <= '2026-06-30' AND posted_at <= '2026-06-30 23:59:59'
    GROUP BY ALL
)
-- Loads only add rows, so a month has changed exactly if one of its counts has.
SELECT m.* EXCLUDE (property_name, approved_credit_amount),
       CASE WHEN charges_then IS NULL THEN 'inserted'
            WHEN charges_then = charge_count AND allocations_then = allocation_count THEN 'unchanged'
            ELSE 'updated' END AS merge_action
FROM monthly_collections m LEFT JOIN first_load USING (property_id, performance_month)
