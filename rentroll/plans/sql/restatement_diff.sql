-- uses: ledger_drillthrough, budget_facts, property_dim
WITH lines(property_id, performance_month, account_type, actual, planned, loaded_at) AS (
    SELECT property_id, performance_month, account_type, actual_amount, 0, source_loaded_at FROM ledger_drillthrough
    UNION ALL
    SELECT property_id, budget_month, account_type, 0, budget_amount, source_loaded_at
    FROM budget_facts SEMI JOIN property_dim USING (property_id)
    WHERE budget_month <= '2026-06-30'
),
reports AS (
    SELECT is_baseline, property_id, performance_month,
           sum(if(account_type = 'revenue', actual, 0)) AS operating_revenue,
           sum(if(account_type = 'expense', actual, 0)) AS operating_expense,
           operating_revenue - operating_expense AS noi,
           sum(CASE account_type WHEN 'revenue' THEN planned WHEN 'expense' THEN -planned ELSE 0 END) AS budget_noi,
           lag(noi, 12) OVER (PARTITION BY is_baseline, property_id ORDER BY performance_month) AS prior_year_noi
    FROM (SELECT *, unnest([true, false]) AS is_baseline FROM lines)
    WHERE loaded_at <= '2026-06-30 23:59:59' OR NOT is_baseline
    GROUP BY is_baseline, property_id, performance_month
)
SELECT property_id, performance_month, column_name, if(bool_or(is_baseline), 'changed', 'added') AS change_type,
       (max(figure) FILTER (is_baseline))::DECIMAL(18, 2) AS baseline_value,
       (max(figure) FILTER (NOT is_baseline))::DECIMAL(18, 2) AS candidate_value
FROM reports
UNPIVOT INCLUDE NULLS (
    figure FOR column_name IN (operating_revenue, operating_expense, noi, budget_noi, prior_year_noi)
)
GROUP BY ALL
HAVING baseline_value IS DISTINCT FROM candidate_value
