-- uses: maintenance_monthly, maintenance_action_queue
SELECT max(month_start_date) AS month_start_date, ifnull(sum(m.work_order_count), 0)::BIGINT AS work_order_count,
       100 * sum(m.work_order_count) / nullif(sum(active_rentable_units), 0) AS work_orders_per_100_units,
       100 * sum(resolution_sla_met_count) / nullif(sum(resolution_sla_eligible_count), 0) AS resolution_sla_pct,
       100 * sum(reactive_count) / nullif(sum(m.work_order_count), 0) AS reactive_pct,
       sum(total_maintenance_cost)::DOUBLE / nullif(sum(active_rentable_units), 0) AS cost_per_active_unit,
       (SELECT count() FROM maintenance_action_queue) AS open_order_count
FROM (FROM maintenance_monthly QUALIFY month_start_date = max(month_start_date) OVER ()) m
