-- uses: actuals_and_budgets, property_dim
WITH months AS (
    SELECT property_id, performance_month,
           sum(if(account_type = 'revenue', actual, 0))::DECIMAL(18, 2) AS earned,
           sum(if(account_type = 'expense', actual, 0))::DECIMAL(18, 2) AS spent,
           sum(if(account_type = 'revenue', planned, 0))::DECIMAL(18, 2) AS to_earn,
           sum(if(account_type = 'expense', planned, 0))::DECIMAL(18, 2) AS to_spend,
           earned - spent AS net,
           row_number() OVER (PARTITION BY property_id ORDER BY performance_month) AS n
    FROM actuals_and_budgets
    GROUP BY property_id, performance_month
)
SELECT m.property_id, m.performance_month, property_name, market_id, property_class, stated_unit_count,
       m.earned AS operating_revenue, m.spent AS operating_expense, m.net AS noi,
       (round((m.net * 100)::HUGEINT * 1000000 / nullif((m.earned * 100)::HUGEINT, 0))::BIGINT * 0.000001)
           ::DECIMAL(18, 6) AS noi_margin,
       m.to_earn AS budget_revenue, m.to_spend AS budget_expense, m.to_earn - m.to_spend AS budget_noi,
       m.earned - m.to_earn AS revenue_favorable_variance, m.to_spend - m.spent AS expense_favorable_variance,
       m.net - budget_noi AS noi_favorable_variance,
       month_ago.net AS prior_month_noi, year_ago.net AS prior_year_noi,
       m.net - month_ago.net AS noi_month_over_month_change, m.net - year_ago.net AS noi_year_over_year_change,
       m.earned - year_ago.earned AS revenue_year_over_year_change,
       m.spent - year_ago.spent AS expense_year_over_year_change
FROM months m
JOIN property_dim p ON p.property_id = m.property_id
LEFT JOIN months month_ago ON month_ago.property_id = m.property_id AND month_ago.n = m.n - 1
LEFT JOIN months year_ago ON year_ago.property_id = m.property_id AND year_ago.n = m.n - 12
