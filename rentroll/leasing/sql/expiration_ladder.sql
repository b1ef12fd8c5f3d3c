-- uses: expiration_exposure
SELECT expiration_month, mitigation_status, count() AS lease_count,
       sum(contractual_monthly_rent)::DECIMAL(18, 2) AS contractual_rent
FROM expiration_exposure
GROUP BY ALL
