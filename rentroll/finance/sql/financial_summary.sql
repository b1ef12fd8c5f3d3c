-- uses: property_financials
SELECT max(performance_month) AS performance_month, sum(f.operating_revenue)::DECIMAL(18, 2) AS operating_revenue,
       sum(f.operating_expense)::DECIMAL(18, 2) AS operating_expense, sum(f.noi)::DECIMAL(18, 2) AS noi,
       sum(f.noi) / nullif(sum(f.operating_revenue), 0) AS noi_margin,
       sum(f.noi_favorable_variance)::DECIMAL(18, 2) AS noi_favorable_variance
FROM (FROM property_financials QUALIFY performance_month = max(performance_month) OVER ()) f
