-- uses: payment_facts, property_dim
WITH paid AS (
    SELECT market_id, date_trunc('month', payment_date)::DATE AS payment_month, tenant_id, payment_amount
    FROM payment_facts JOIN property_dim USING (property_id)
    WHERE payment_status = 'posted' AND payment_date <= '2026-06-30' AND tenant_id IS NOT NULL
)
SELECT market_id, payment_month, count() AS payment_count, sum(payment_amount)::DECIMAL(18, 2) AS payment_amount,
       count(DISTINCT tenant_id) AS paying_tenants,
       (SELECT count(DISTINCT tenant_id) FROM paid earlier
        WHERE earlier.market_id IS NOT DISTINCT FROM paid.market_id
          AND date_diff('month', earlier.payment_month, paid.payment_month) BETWEEN 0 AND 11) AS paying_tenants_12m
FROM paid
GROUP BY market_id, payment_month
