-- uses: property_financials, expense_drivers, monthly_collections, peer_performance, portfolio_contribution
-- uses: financial_review_queue, ledger_drillthrough, charge_facts
WITH property_months AS (
    SELECT 'property_financials' AS mart_name, property_id, performance_month FROM property_financials
    UNION ALL SELECT 'peer_performance', property_id, performance_month FROM peer_performance
    UNION ALL SELECT 'portfolio_contribution', property_id, performance_month FROM portfolio_contribution
    UNION ALL SELECT 'financial_review_queue', property_id, performance_month FROM financial_review_queue
),
loads AS (
    SELECT *, NULL::VARCHAR AS account_code, NULL::VARCHAR AS account_name, (
        SELECT max(l.source_loaded_at) FROM ledger_drillthrough l
        WHERE l.property_id = m.property_id AND l.performance_month = m.performance_month
    ) AS source_loaded_at
    FROM property_months m
    UNION ALL
    SELECT 'expense_drivers', property_id, performance_month, account_code, account_name, (
        SELECT max(l.source_loaded_at) FROM ledger_drillthrough l
        WHERE l.property_id = m.property_id AND l.performance_month = m.performance_month AND l.account_type = 'expense'
          AND l.account_code IS NOT DISTINCT FROM m.account_code AND l.account_name IS NOT DISTINCT FROM m.account_name
    )
    FROM expense_drivers m
    UNION ALL
    SELECT 'monthly_collections', property_id, performance_month, NULL, NULL, (
        SELECT max(c.source_loaded_at) FROM charge_facts c
        WHERE c.property_id = m.property_id AND date_trunc('month', due_date) = m.performance_month
          AND charge_type <> 'writeoff' AND posted_at <= '2026-06-30 23:59:59'
    )
    FROM monthly_collections m
)
SELECT *, ifnull(source_loaded_at > '2026-06-30 23:59:59', false) AS loaded_after_cutoff FROM loads
