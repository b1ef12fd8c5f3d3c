-- uses: status_event_facts
SELECT DISTINCT ON (work_order_id)
       work_order_id, property_id, work_order_status AS latest_status, event_at AS latest_status_at,
       event_sequence AS latest_sequence, count() OVER log AS event_count,
       count() FILTER (work_order_status = 'reopened') OVER log AS reopen_count,
       work_order_status <> 'closed' AS is_open,
       if(is_open, NULL, max(event_at) OVER (PARTITION BY work_order_id, work_order_status)) AS valid_closed_at
FROM status_event_facts
WHERE work_order_status IS NOT NULL
WINDOW log AS (PARTITION BY work_order_id)
ORDER BY event_sequence DESC, status_event_id DESC
