-- uses: property_financials
SELECT performance_month, sum(noi)::DECIMAL(18, 2) AS noi, sum(budget_noi)::DECIMAL(18, 2) AS budget_noi,
       sum(operating_revenue)::DECIMAL(18, 2) AS operating_revenue,
       sum(operating_expense)::DECIMAL(18, 2) AS operating_expense
FROM property_financials
GROUP BY ALL
