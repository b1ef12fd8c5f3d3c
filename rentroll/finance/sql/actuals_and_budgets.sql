-- uses: ledger_drillthrough, budget_facts
SELECT property_id, performance_month, account_code, account_name, account_type, actual_amount AS actual, 0 AS planned
FROM ledger_drillthrough
UNION ALL
SELECT property_id, budget_month, account_code, account_name, account_type, 0, budget_amount
FROM budget_facts
WHERE budget_month <= '2026-06-30'
