-- uses: work_order_facts
SELECT work_order_id, vendor_id, total_cost FROM work_order_facts WHERE opened_at >= '2026-01-01'
