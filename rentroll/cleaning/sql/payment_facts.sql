SELECT payment_id, property_id, tenant_id, payment_date, amount AS payment_amount,
       lower(trim(status)) AS payment_status, posted_at, source_system, source_record_id, source_loaded_at
FROM payments
WHERE payment_date IS NOT NULL AND amount >= 0
