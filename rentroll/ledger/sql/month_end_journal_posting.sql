-- uses: valid_charges, payment_facts, work_order_facts
WITH activity(property_id, day, kind, debited, credited, amount) AS (
    SELECT property_id, due_date, 'RENT', 'ASSET_AR', 'REV_RENT', amount - approved_credit_amount
    FROM valid_charges WHERE charge_type = 'rent'
    UNION ALL
    SELECT property_id, due_date, 'OTHER', 'ASSET_AR', 'REV_OTHER', amount - approved_credit_amount
    FROM valid_charges WHERE charge_type = 'other_income'
    UNION ALL
    SELECT property_id, payment_date, 'CASH', 'ASSET_CASH', 'ASSET_AR', payment_amount
    FROM payment_facts WHERE payment_status = 'posted'
    UNION ALL
    SELECT property_id, opened_at::DATE, 'EXP_REPAIRS', 'EXP_REPAIRS', 'ASSET_CASH', total_cost FROM work_order_facts
)
SELECT 'J-' || property_id || strftime(day, '-%Y%m-') || kind AS journal_id, account_code, property_id,
       last_day(day) AS posting_date,
       sum(if(account_code = debited, amount, 0))::DECIMAL(18, 2) AS debit_amount,
       sum(if(account_code = credited, amount, 0))::DECIMAL(18, 2) AS credit_amount
FROM (SELECT *, unnest([debited, credited]) AS account_code FROM activity)
WHERE property_id IS NOT NULL AND day BETWEEN '2023-07-01' AND '2026-06-30'
GROUP BY ALL
HAVING sum(amount) <> 0
