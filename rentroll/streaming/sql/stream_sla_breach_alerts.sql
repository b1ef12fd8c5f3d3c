-- uses: orders_with_targets, status_event_facts
FROM (
    SELECT work_order_id, o.property_id, priority, opened_at + to_hours(resolution_target_hours::INT) AS deadline_at,
           min(if(e.work_order_status = 'closed', event_at, NULL)) AS first_closed_at
    FROM orders_with_targets o JOIN status_event_facts e USING (work_order_id)
    WHERE event_at <= '2026-06-30 23:59:59'
    GROUP BY ALL
)
WHERE deadline_at < least(first_closed_at, TIMESTAMP '2026-06-30 23:59:59')
