-- uses: recurring_issues
SELECT *, row_number() OVER (ORDER BY -recurring_orders, -recurring_cost, property_id, category) AS hotspot_rank
FROM (
    SELECT property_id, category, property_name, count() AS recurring_orders, count(DISTINCT unit_id) AS affected_units,
           sum(total_cost)::DECIMAL(18, 2) AS recurring_cost
    FROM recurring_issues
    GROUP BY ALL
)
