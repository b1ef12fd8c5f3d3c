-- uses: daily_occupancy, unit_dim, rent_billing_run, charge_facts, allocation_facts
WITH rents AS (
    SELECT *, (SELECT sum(allocated_amount) FROM allocation_facts a
               WHERE a.charge_id = c.charge_id AND allocation_date <= '2026-06-30') AS cash
    FROM charge_facts c WHERE charge_type = 'rent' AND posted_at <= '2026-06-30 23:59:59'
), unit_months AS (
    SELECT o.property_id, occupancy_date, market_rent, b.amount, charged.*
    FROM daily_occupancy o
    JOIN unit_dim u ON u.property_id = o.property_id AND is_rentable
        AND occupancy_date BETWEEN active_from AND ifnull(active_to, occupancy_date)
    LEFT JOIN rent_billing_run b ON b.unit_id = u.unit_id AND b.due_date = occupancy_date,
    LATERAL (
        SELECT ifnull(sum(charge_amount), 0) AS gross, ifnull(sum(approved_credit_amount), 0) AS credits,
               ifnull(sum(net_charge_amount), 0) AS net, ifnull(sum(cash), 0) AS paid
        FROM rents r WHERE r.unit_id = u.unit_id AND date_trunc('month', r.due_date) = occupancy_date
    ) charged
    WHERE day(occupancy_date) = 1
)
SELECT property_id, occupancy_date AS performance_month, count() AS active_rentable_units, count(amount) AS leased_units,
       sum(market_rent)::DECIMAL(18, 2) AS potential_rent,
       sum(if(amount IS NULL, market_rent, 0))::DECIMAL(18, 2) AS vacancy_loss,
       sum(ifnull(market_rent - amount, 0))::DECIMAL(18, 2) AS loss_to_lease,
       sum(ifnull(amount, 0) - gross)::DECIMAL(18, 2) AS unbilled_rent, sum(credits)::DECIMAL(18, 2) AS concessions,
       sum(net - paid)::DECIMAL(18, 2) AS unpaid_rent, sum(paid)::DECIMAL(18, 2) AS collected_rent,
       100 * sum(paid)::DOUBLE / nullif(sum(market_rent), 0) AS economic_occupancy_pct
FROM unit_months
GROUP BY ALL
