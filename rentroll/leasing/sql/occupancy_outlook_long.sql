-- uses: occupancy_scenario, property_dim
SELECT property_id, forecast_month_end, unnest(['committed_occupancy_pct', 'base_scenario_occupancy_pct']) AS scenario,
       property_name, unnest([committed_occupancy_pct, base_scenario_occupancy_pct]) AS occupancy_pct
FROM occupancy_scenario JOIN property_dim USING (property_id)
