-- uses: gl_facts, work_order_facts
WITH lines AS (
    SELECT g.work_order_id, f.property_id AS booked_to, f.debit_amount - f.credit_amount AS net
    FROM gl_facts f JOIN gl_entries g USING (gl_entry_id)
    WHERE f.account_code = 'EXP_REPAIRS' AND g.work_order_id IS NOT NULL
), totals AS (
    SELECT work_order_id, property_id, vendor_id, total_cost, count(net) AS line_count,
           ifnull(sum(net), 0)::DECIMAL(18, 2) AS invoiced_amount,
           bool_and(ifnull(booked_to = property_id, false)) AS is_own
    FROM lines FULL JOIN work_order_facts USING (work_order_id)
    GROUP BY ALL
)
SELECT * EXCLUDE is_own, (invoiced_amount - total_cost)::DECIMAL(18, 2) AS cost_difference,
       CASE WHEN work_order_id NOT IN (SELECT work_order_id FROM work_orders) THEN 'unknown_order'
            WHEN work_order_id NOT IN (SELECT work_order_id FROM work_order_facts) THEN 'rejected_order'
            WHEN line_count = 0 THEN 'not_invoiced'
            WHEN NOT is_own THEN 'property_differs'
            WHEN abs(invoiced_amount - total_cost) > 0.01 THEN 'amount_differs'
            ELSE 'matched' END AS match_status
FROM totals
WHERE line_count > 0 OR total_cost >= 700
