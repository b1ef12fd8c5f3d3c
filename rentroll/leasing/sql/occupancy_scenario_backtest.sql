-- uses: lease_facts, property_dim, unit_dim, tenant_dim, month_end_occupancy, renewal_turnover, vacancy_episodes
WITH replays AS (
    SELECT last_day(month) AS as_of_date FROM range(DATE '2023-07-01', DATE '2026-06-01', INTERVAL 1 MONTH) months(month)
), renewals AS (
    FROM replays JOIN renewal_turnover ON lease_end_date <= as_of_date
), vacancies AS (
    FROM replays JOIN vacancy_episodes ON vacancy_end_date < as_of_date
), expirations AS (
    SELECT as_of_date, property_id, lease_end_date
    FROM lease_facts l
    JOIN unit_dim USING (unit_id, property_id)
    JOIN tenant_dim USING (tenant_id)
    JOIN replays ON lease_start_date <= as_of_date AND as_of_date < lease_end_date
    WHERE NOT EXISTS (FROM lease_facts n WHERE n.renewal_of_lease_id = l.lease_id AND n.signed_date <= as_of_date)
), outlook AS (
    SELECT d.as_of_date, property_id, month_end_date, active_rentable_units, occupied_units,
           (SELECT count(DISTINCT unit_id) FROM lease_facts l
            WHERE l.property_id = p.property_id AND signed_date <= d.as_of_date
              AND month_end_date BETWEEN lease_start_date AND lease_end_date) AS signed,
           (SELECT coalesce(avg(is_renewal::INT) FILTER (x.property_id = p.property_id),
                            avg(is_renewal::INT) FILTER (x.market_id = p.market_id AND x.property_class = p.property_class),
                            0.75)
            FROM renewals x WHERE x.as_of_date = d.as_of_date) AS r,
           (SELECT coalesce(avg(vacancy_days) FILTER (x.property_id = p.property_id),
                            avg(vacancy_days) FILTER (x.market_id = p.market_id AND x.property_class = p.property_class),
                            30)
            FROM vacancies x WHERE x.as_of_date = d.as_of_date) AS v
    FROM month_end_occupancy
    JOIN property_dim p USING (property_id)
    JOIN replays d ON month_end_date > d.as_of_date AND month_end_date <= d.as_of_date + INTERVAL 1 YEAR
), compared AS (
    SELECT as_of_date, property_id, month_end_date AS forecast_month_end,
           date_diff('month', as_of_date, month_end_date)::INT AS horizon_months,
           100 * signed / active_rentable_units AS committed_occupancy_pct,
           100 * least(signed + refilled, active_rentable_units) / active_rentable_units AS base_scenario_occupancy_pct,
           100 * occupied_units / active_rentable_units AS actual_occupancy_pct
    FROM outlook o, LATERAL (
        SELECT ifnull(sum(if(v = 0, r, r + (1 - r) * least(1, (month_end_date - lease_end_date) / v))), 0) AS refilled
        FROM expirations e
        WHERE e.as_of_date = o.as_of_date AND e.property_id = o.property_id AND lease_end_date < month_end_date
    )
)
SELECT *, avg(abs(committed_occupancy_pct - actual_occupancy_pct)) OVER horizon AS horizon_committed_error,
       avg(abs(base_scenario_occupancy_pct - actual_occupancy_pct)) OVER horizon AS horizon_scenario_error
FROM compared
WINDOW horizon AS (PARTITION BY horizon_months)
