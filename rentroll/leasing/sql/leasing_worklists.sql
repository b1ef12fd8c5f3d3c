-- uses: leasing_action_queue, expiration_exposure, delinquency_aging
SELECT 'actions' AS list_name, action_id AS item_id,
       row_number() OVER (ORDER BY -priority_score, action_id) AS list_position,
       property_id, unit_number, tenant_name, action_date AS item_date, financial_exposure AS amount
FROM leasing_action_queue
UNION ALL
SELECT 'expirations', lease_id,
       row_number() OVER (ORDER BY is_mitigated, days_to_expiration, contractual_monthly_rent, lease_id),
       property_id, unit_number, tenant_name, expiration_date, contractual_monthly_rent
FROM expiration_exposure
UNION ALL
SELECT 'delinquency', charge_id, row_number() OVER (ORDER BY -days_past_due, -outstanding_balance, charge_id),
       property_id, unit_number, tenant_name, due_date, outstanding_balance
FROM delinquency_aging
