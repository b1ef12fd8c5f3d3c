-- uses: gl_facts, property_dim
SELECT property_id, date_trunc('month', posting_date)::DATE AS performance_month, count() AS line_count,
       sum(if(account_type = 'revenue', credit_amount - debit_amount, 0))::DECIMAL(18, 2) AS operating_revenue,
       sum(if(account_type = 'expense', debit_amount - credit_amount, 0))::DECIMAL(18, 2) AS operating_expense,
       sum(credit_amount - debit_amount)::DECIMAL(18, 2) AS noi, max(source_loaded_at) AS source_loaded_at
FROM gl_facts SEMI JOIN property_dim USING (property_id)
WHERE account_type IN ('revenue', 'expense')
GROUP BY ALL
