-- uses: expiration_exposure
SELECT property_id, property_name, count(at_risk) AS unmitigated_count,
       ifnull(sum(at_risk), 0)::DECIMAL(18, 2) AS rent_at_risk, count(at_risk) >= 40 AS is_cluster
FROM (
    SELECT *, if(is_mitigated OR expiration_date > '2026-09-30', NULL, contractual_monthly_rent) AS at_risk
    FROM expiration_exposure
)
GROUP BY ALL
