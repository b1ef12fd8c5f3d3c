-- uses: work_order_facts
SELECT work_order_id || '-' || n AS status_event_id, work_order_id, n::INT AS event_sequence, status, event_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY work_order_id ORDER BY stage) AS n
    FROM (
        SELECT work_order_id, unnest([1, 2, 3]) AS stage, unnest(['opened', 'in_progress', 'closed']) AS status,
               unnest([opened_at, first_response_at, closed_at]) AS event_at
        FROM work_order_facts
    )
    WHERE event_at IS NOT NULL
)
