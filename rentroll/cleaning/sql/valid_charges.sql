SELECT DISTINCT * REPLACE (lower(trim(charge_type)) AS charge_type)
FROM charges c
WHERE COLUMNS(['charge_date', 'due_date', 'posted_at']) IS NOT NULL
  AND approved_credit_amount BETWEEN 0 AND abs(amount)
  AND (amount >= 0 OR lower(trim(c.charge_type)) = 'writeoff')
