-- uses: property_dim, gl_facts, charge_facts, payment_facts, work_order_facts
WITH activity(table_name, record_id, property_id, journal_id, activity_date, amount) AS (
    SELECT 'gl_facts', gl_entry_id, property_id, journal_id, posting_date, debit_amount - credit_amount FROM gl_facts
    UNION ALL SELECT 'charge_facts', charge_id, property_id, NULL, charge_date, charge_amount FROM charge_facts
    UNION ALL SELECT 'payment_facts', payment_id, property_id, NULL, payment_date, payment_amount FROM payment_facts
    UNION ALL SELECT 'work_order_facts', work_order_id, property_id, NULL, opened_at::DATE, total_cost
    FROM work_order_facts
)
SELECT activity.*, if(activity_date < active_from, 'before_ownership', 'after_ownership') AS finding,
       if(activity_date < active_from, active_from - activity_date, activity_date - active_to)::INT AS days_outside
FROM activity JOIN property_dim USING (property_id)
WHERE activity_date < active_from OR activity_date > active_to
