-- uses: charge_facts, payment_facts, allocation_facts, status_event_facts
WITH entries(table_name, record_id, property_id, amount, source_loaded_at, compared) AS (
    SELECT 'charge_facts', charge_id, property_id, charge_amount, source_loaded_at,
           [lease_id, charge_type, due_date::TEXT, charge_amount::TEXT] FROM charge_facts
    UNION ALL
    SELECT 'payment_facts', payment_id, property_id, payment_amount, source_loaded_at,
           [property_id, tenant_id, payment_date::TEXT, payment_amount::TEXT, payment_status] FROM payment_facts
    UNION ALL
    SELECT 'allocation_facts', payment_allocation_id, property_id, allocated_amount, source_loaded_at,
           [payment_id, charge_id, allocation_date::TEXT, allocated_amount::TEXT] FROM allocation_facts
    UNION ALL
    SELECT 'status_event_facts', status_event_id, property_id, NULL, source_loaded_at,
           [work_order_id, work_order_status, event_at::TEXT, event_sequence::TEXT] FROM status_event_facts
)
SELECT table_name, record_id, first_value(record_id) OVER (alike ORDER BY source_loaded_at, record_id) AS original_record_id,
       count(*) OVER alike AS group_size, property_id, amount, source_loaded_at
FROM entries
WHERE list_count(compared) = len(compared)
WINDOW alike AS (PARTITION BY table_name, compared)
QUALIFY record_id != original_record_id
