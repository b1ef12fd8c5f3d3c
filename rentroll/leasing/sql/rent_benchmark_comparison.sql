-- uses: unit_dim, property_dim, lease_facts
WITH units AS (
    SELECT unit_id, market_id, bedrooms, market_rent
    FROM rental_units SEMI JOIN unit_dim USING (unit_id) JOIN property_dim USING (property_id)
    WHERE market_id IS NOT NULL AND bedrooms >= 0
)
SELECT *, average_rent / nullif(benchmark_rent, 0) AS rent_to_benchmark
FROM (
    SELECT market_id, bedrooms, market_id || '|2026|' || bedrooms AS benchmark_key, 2026 AS fiscal_year,
           list(market_rent ORDER BY market_rent)[(2 * count() + 4) // 5] AS benchmark_rent
    FROM units
    GROUP BY market_id, bedrooms
) b, LATERAL (
    SELECT count() AS lease_count, count() FILTER (monthly_rent > benchmark_rent) AS leases_above_benchmark,
           avg(monthly_rent) AS average_rent
    FROM units u JOIN lease_facts USING (unit_id)
    WHERE u.market_id = b.market_id AND u.bedrooms = b.bedrooms
      AND DATE '2026-06-30' BETWEEN lease_start_date AND lease_end_date
)
