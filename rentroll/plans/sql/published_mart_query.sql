-- uses: property_financials, property_dim
WITH class_a AS (SELECT property_id FROM property_dim WHERE is_active AND property_class = 'A'),
selected AS (
    SELECT property_id, property_name, performance_month, operating_revenue, noi, noi_favorable_variance
    FROM property_financials
    WHERE performance_month <= '2026-03-15'
    QUALIFY performance_month = max(performance_month) OVER ()
)
SELECT 'portfolio' AS request_name, * FROM selected
UNION ALL
SELECT 'active_class_a', * FROM selected WHERE property_id IN (FROM class_a) OR NOT EXISTS (FROM class_a)
