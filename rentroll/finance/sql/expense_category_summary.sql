-- uses: expense_drivers
SELECT *, row_number() OVER (ORDER BY -expense_year_over_year_change, account_name) AS rise_rank
FROM (
    SELECT account_name, performance_month, sum(COLUMNS([
        'actual_expense', 'budget_expense', 'expense_favorable_variance', 'expense_year_over_year_change'
    ]))::DECIMAL(18, 2)
    FROM (FROM expense_drivers QUALIFY performance_month = max(performance_month) OVER ())
    GROUP BY account_name, performance_month
)
