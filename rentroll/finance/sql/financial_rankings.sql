-- uses: property_financials, peer_performance, monthly_collections
WITH entries(list_name, property_id, property_name, performance_month, metric_value, balance) AS (
    SELECT 'budget_variance', property_id, property_name, performance_month, noi_favorable_variance::DOUBLE, 0
    FROM property_financials
    UNION ALL
    SELECT 'peer_gap', property_id, property_name, performance_month, noi_per_unit_vs_peer, 0 FROM peer_performance
    UNION ALL
    SELECT 'collection', property_id, property_name, performance_month, (100 * collection_rate)::DOUBLE,
           outstanding_charge_balance
    FROM monthly_collections
)
SELECT list_name, property_id,
       row_number() OVER (PARTITION BY list_name ORDER BY round(metric_value, 9), -balance, property_id)
           AS list_position,
       property_name, performance_month, metric_value
FROM (FROM entries QUALIFY performance_month = max(performance_month) OVER (PARTITION BY list_name))
