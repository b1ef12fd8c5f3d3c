-- uses: property_financials, peer_performance, maintenance_monthly
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY performance_month) AS n FROM property_financials
), months AS (
    SELECT property_id AS id, performance_month AS month FROM property_financials
    UNION SELECT property_id, month_start_date FROM maintenance_monthly
)
SELECT id AS property_id, month AS performance_month, y.performance_month AS prior_year_month,
       y.operating_revenue AS prior_year_operating_revenue, y.operating_expense AS prior_year_operating_expense,
       y.performance_month + INTERVAL 1 YEAR != month AS is_year_shifted, cohort_size - 1 AS peer_property_count,
       b.work_order_count AS prior_work_order_count, b.total_maintenance_cost AS prior_total_maintenance_cost,
       ((((b.total_maintenance_cost * 100)::HUGEINT * 20000 + b.work_order_count) // (2 * nullif(b.work_order_count, 0)))
           ::DECIMAL(18, 0) * 0.000001)::DECIMAL(18, 6) AS prior_cost_per_work_order
FROM months
LEFT JOIN numbered f ON f.property_id = id AND f.performance_month = month
LEFT JOIN numbered y ON y.property_id = id AND y.n = f.n - 12
LEFT JOIN peer_performance p ON p.property_id = id AND p.performance_month = month
LEFT JOIN maintenance_monthly m ON m.property_id = id AND m.month_start_date = month
LEFT JOIN maintenance_monthly b ON b.property_id = id AND b.month_start_date + INTERVAL 1 MONTH = m.month_start_date
