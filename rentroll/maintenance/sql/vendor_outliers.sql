-- uses: vendor_scorecard
SELECT vendor_id, category, priority,
       row_number() OVER (
           ORDER BY -round(cost_per_order_delta, 6), -round(resolution_hours_delta, 6), vendor_id, category, priority
       ) AS outlier_rank,
       vendor_name, comparable_completed_count, average_cost_per_order, cost_per_order_delta,
       average_resolution_hours, resolution_hours_delta, resolution_sla_compliance_pct
FROM vendor_scorecard
WHERE comparison_status = 'comparable'
