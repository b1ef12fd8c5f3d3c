-- uses: orders_with_targets, status_event_facts, unit_dim, property_dim, vendor_dim
WITH logs AS (
    SELECT work_order_id,
           list(work_order_status ORDER BY event_sequence, status_event_id)
               FILTER (work_order_status IS NOT NULL) AS statuses,
           list(event_at ORDER BY event_sequence, status_event_id) AS times,
           list(event_at) FILTER (work_order_status = 'closed') AS closes
    FROM status_event_facts
    WHERE event_at <= '2026-06-30 23:59:59'
    GROUP BY ALL
)
SELECT work_order_id, property_id, property_name, unit_id, unit_number, vendor_id, vendor_name, opened_at,
       first_response_at, priority, category, maintenance_type, labor_cost, material_cost, vendor_cost, total_cost,
       ifnull(statuses[-1], work_order_status) AS latest_status, times[-1] AS latest_status_at,
       if(statuses[-1] = 'closed', list_max(closes), NULL) AS valid_closed_at,
       ifnull(len([s FOR s IN statuses IF s = 'reopened']), 0) AS reopen_count,
       response_target_hours, resolution_target_hours,
       date_diff('second', opened_at, first_response_at) / 3600 AS response_hours,
       date_diff('second', opened_at, valid_closed_at) / 3600 AS resolution_hours,
       ifnull(response_hours <= response_target_hours, nullif(age <= response_target_hours, true)) AS response_sla_met,
       ifnull(resolution_hours <= resolution_target_hours, nullif(age <= resolution_target_hours, true))
           AS resolution_sla_met,
       latest_status <> 'closed' AS is_open_as_of_cutoff, if(is_open_as_of_cutoff, age, NULL) AS open_age_hours
FROM (SELECT *, date_diff('second', opened_at, TIMESTAMP '2026-06-30 23:59:59') / 3600 AS age FROM orders_with_targets)
JOIN unit_dim USING (unit_id, property_id)
JOIN property_dim USING (property_id)
JOIN vendor_dim USING (vendor_id)
LEFT JOIN logs USING (work_order_id)
