-- uses: recurring_issues, work_order_facts
WITH RECURSIVE chain(work_order_id, root_work_order_id, repeat_depth) AS (
    SELECT DISTINCT prior_work_order_id, prior_work_order_id, 0
    FROM recurring_issues
    WHERE prior_work_order_id NOT IN (SELECT work_order_id FROM recurring_issues)
    UNION ALL
    SELECT r.work_order_id, root_work_order_id, repeat_depth + 1
    FROM chain JOIN recurring_issues r ON r.prior_work_order_id = chain.work_order_id
)
SELECT work_order_id, unit_id, category, root_work_order_id, repeat_depth, count() OVER whole AS chain_order_count,
       (sum(total_cost) OVER whole)::DECIMAL(18, 2) AS chain_total_cost
FROM chain JOIN work_order_facts USING (work_order_id)
WINDOW whole AS (PARTITION BY root_work_order_id)
