-- uses: work_order_facts
SELECT o.*, respond::DOUBLE AS response_target_hours, resolve::DOUBLE AS resolution_target_hours
FROM work_order_facts o
JOIN (VALUES ('emergency', 1, 8), ('high', 4, 24), ('normal', 24, 72), ('low', 48, 120)) t(priority, respond, resolve)
USING (priority)
WHERE opened_at >= '2023-07-01'
