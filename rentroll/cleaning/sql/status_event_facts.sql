-- uses: work_order_facts
SELECT status_event_id, work_order_id, property_id, unit_id, lower(trim(status)) AS work_order_status,
       event_at, event_sequence, e.source_system, e.source_record_id, e.source_loaded_at
FROM work_order_status_history e JOIN work_order_facts USING (work_order_id)
WHERE event_at >= opened_at AND event_sequence > 0
