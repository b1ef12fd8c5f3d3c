-- uses: property_dim, property_financials, monthly_collections, financial_review_queue, month_end_occupancy
-- uses: expiration_exposure, delinquency_aging, maintenance_monthly, backlog_monthly
SELECT property_id, p.property_name, f.noi, f.noi_favorable_variance, collection_rate, review_priority,
       physical_occupancy_pct,
       (SELECT ifnull(sum(unmitigated_rent_exposure), 0) FROM expiration_exposure e
        WHERE e.property_id = p.property_id)::DECIMAL(18, 2) AS unmitigated_monthly_rent,
       (SELECT ifnull(sum(outstanding_balance), 0) FROM delinquency_aging d
        WHERE d.property_id = p.property_id)::DECIMAL(18, 2) AS delinquent_balance,
       total_maintenance_cost, backlog_count, breached_backlog_count
FROM property_dim p
LEFT JOIN (FROM property_financials WHERE performance_month = '2026-06-01') f USING (property_id)
LEFT JOIN (FROM monthly_collections WHERE performance_month = '2026-06-01') USING (property_id)
LEFT JOIN financial_review_queue USING (property_id)
LEFT JOIN (FROM month_end_occupancy WHERE month_end_date = '2026-06-30') USING (property_id)
LEFT JOIN (FROM maintenance_monthly WHERE month_start_date = '2026-06-01') USING (property_id)
LEFT JOIN (FROM backlog_monthly WHERE month_start_date = '2026-06-01') USING (property_id)
WHERE is_active
