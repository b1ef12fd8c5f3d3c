-- uses: delinquency_aging
SELECT aging_bucket, sum(outstanding_balance)::DECIMAL(18, 2) AS outstanding_balance, count() AS charge_count
FROM delinquency_aging
GROUP BY ALL
