-- uses: renewal_turnover, expiration_exposure
SELECT lease_id, property_id, 'holdout' AS score_group, is_renewal
FROM renewal_turnover
WHERE lease_end_date > '2025-12-31'
UNION ALL
SELECT lease_id, property_id, 'upcoming', NULL FROM expiration_exposure WHERE NOT is_mitigated
