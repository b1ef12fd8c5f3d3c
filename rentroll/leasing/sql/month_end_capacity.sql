-- uses: property_dim, unit_dim
SELECT property_id, property_name, market_id, property_class, month_start_date, month_end,
       (SELECT count() FROM unit_dim u
        WHERE u.property_id = p.property_id AND is_rentable
          AND month_end BETWEEN u.active_from AND ifnull(u.active_to, 'infinity')) AS active_rentable_units
FROM property_dim p
JOIN (
    SELECT range::DATE AS month_start_date, last_day(range) AS month_end
    FROM range(DATE '2023-07-01', DATE '2027-07-01', INTERVAL 1 MONTH)
) ON month_end BETWEEN p.active_from AND ifnull(p.active_to, 'infinity')
