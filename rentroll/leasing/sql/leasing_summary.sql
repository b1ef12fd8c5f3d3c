-- uses: month_end_occupancy, expiration_exposure, delinquency_aging, leasing_action_queue
SELECT (SELECT 100 * sum(occupied_units) / sum(active_rentable_units) FROM month_end_occupancy
        WHERE month_end_date = '2026-06-30') AS physical_occupancy_pct,
       (SELECT ifnull(sum(unmitigated_rent_exposure), 0) FROM expiration_exposure)::DECIMAL(18, 2)
           AS unmitigated_monthly_rent,
       (SELECT ifnull(sum(outstanding_balance), 0) FROM delinquency_aging)::DECIMAL(18, 2) AS delinquent_balance,
       (SELECT count() FROM leasing_action_queue) AS open_action_count
