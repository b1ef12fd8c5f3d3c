SELECT * EXCLUDE (is_synthetic) REPLACE (
    date_trunc('month', budget_month)::DATE AS budget_month, upper(trim(account_code)) AS account_code,
    trim(account_name) AS account_name, lower(trim(account_type)) AS account_type
)
FROM budgets
WHERE budget_month IS NOT NULL AND budget_amount >= 0
