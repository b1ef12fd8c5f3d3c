-- uses: gl_facts
WITH months AS (SELECT range::DATE AS period_month FROM range(DATE '2023-07-01', DATE '2026-07-01', INTERVAL 1 MONTH)),
balances AS (
    SELECT property_id, account_code, period_month, count() FILTER (posting_date >= period_month) AS entry_count,
           sum(if(posting_date < period_month, g.debit_amount - g.credit_amount, 0))::DECIMAL(18, 2) AS opening_balance,
           sum(if(posting_date < period_month, 0, g.debit_amount))::DECIMAL(18, 2) AS debit_amount,
           sum(if(posting_date < period_month, 0, g.credit_amount))::DECIMAL(18, 2) AS credit_amount,
           sum(g.debit_amount - g.credit_amount)::DECIMAL(18, 2) AS closing_balance
    FROM gl_facts g JOIN months ON posting_date <= last_day(period_month)
    GROUP BY property_id, account_code, period_month
)
SELECT *, abs(property_imbalance) <= 0.01 AS is_balanced
FROM (
    SELECT *, (sum(closing_balance) OVER (PARTITION BY property_id, period_month))::DECIMAL(18, 2) AS property_imbalance
    FROM balances
)
