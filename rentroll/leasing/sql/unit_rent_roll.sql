-- uses: property_dim, unit_dim, lease_facts, delinquency_aging
WITH lived_days AS (
    SELECT *, unnest(generate_series(
        greatest(lease_start_date, move_in_date), least(lease_end_date, move_out_date, '2026-06-30'), INTERVAL 1 DAY
    ))::DATE AS day
    FROM lease_facts
),
occupants AS (
    SELECT DISTINCT ON (unit_id) unit_id, lease_id, tenant_id, lease_end_date, monthly_rent
    FROM lived_days
    WHERE day = '2026-06-30'
    ORDER BY unit_id, lease_start_date, lease_id
)
SELECT unit_id, property_id, unit_number, market_rent, lease_id IS NOT NULL AS is_occupied, lease_id, tenant_id,
       lease_end_date, monthly_rent, (market_rent - monthly_rent)::DECIMAL(18, 2) AS loss_to_lease,
       (SELECT nullif(DATE '2026-06-30' - max(day), 0)::INT FROM lived_days d WHERE d.unit_id = u.unit_id)
           AS days_vacant,
       (SELECT min(l.lease_start_date) FROM lease_facts l
        WHERE l.unit_id = u.unit_id AND l.lease_start_date > '2026-06-30' AND l.signed_date <= '2026-06-30')
           AS next_lease_start_date,
       (SELECT ifnull(sum(outstanding_balance), 0)::DECIMAL(18, 2) FROM delinquency_aging a WHERE a.unit_id = u.unit_id)
           AS delinquent_balance
FROM unit_dim u
JOIN property_dim p USING (property_id)
LEFT JOIN occupants USING (unit_id)
WHERE is_rentable AND p.is_active AND DATE '2026-06-30' BETWEEN u.active_from AND ifnull(u.active_to, 'infinity')
