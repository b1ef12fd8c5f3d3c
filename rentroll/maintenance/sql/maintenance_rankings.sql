-- uses: maintenance_monthly, backlog_monthly, cost_bridge
SELECT property_id, property_name, month_start_date, work_orders_per_100_units, resolution_sla_compliance_pct,
       backlog_count, breached_backlog_count, cost_per_active_unit, total_cost_change, primary_cost_driver,
       row_number() OVER (ORDER BY -breached_backlog_count, -work_orders_per_100_units, property_id) AS service_rank,
       row_number() OVER (ORDER BY -round(cost_per_active_unit, 9), property_id) AS cost_per_unit_rank,
       row_number() OVER (ORDER BY -abs(total_cost_change), property_id) AS cost_change_rank
FROM (FROM maintenance_monthly QUALIFY month_start_date = max(month_start_date) OVER ())
JOIN backlog_monthly USING (property_id, month_start_date)
JOIN cost_bridge USING (property_id, month_start_date)
