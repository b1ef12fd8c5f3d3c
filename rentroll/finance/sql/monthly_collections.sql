-- uses: charges_with_cash, property_dim
SELECT *, charges_net_of_credits - allocated_payment_amount AS outstanding_charge_balance,
       (round((allocated_payment_amount * 100)::HUGEINT * 1000000
              / nullif((charges_net_of_credits * 100)::HUGEINT, 0))::BIGINT * 0.000001)
           ::DECIMAL(18, 6) AS collection_rate
FROM (
    SELECT property_id, date_trunc('month', due_date)::DATE AS performance_month, property_name,
           count() AS charge_count, sum(receipts)::BIGINT AS allocation_count,
           sum(net_charge_amount)::DECIMAL(18, 2) AS charges_net_of_credits,
           sum(approved_credit_amount)::DECIMAL(18, 2) AS approved_credit_amount,
           sum(paid)::DECIMAL(18, 2) AS allocated_payment_amount
    FROM charges_with_cash JOIN property_dim USING (property_id)
    WHERE charge_type <> 'writeoff' AND due_date <= '2026-06-30' AND posted_at <= '2026-06-30 23:59:59'
    GROUP BY ALL
)
