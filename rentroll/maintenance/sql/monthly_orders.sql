-- uses: month_end_capacity, work_order_performance
-- Every property month of the history, once per order opened in it, or once with nulls.
SELECT m.property_id, month_start_date, m.property_name, active_rentable_units, o.* EXCLUDE (property_id, property_name)
FROM month_end_capacity m
LEFT JOIN work_order_performance o ON o.property_id = m.property_id AND last_day(opened_at) = month_end
WHERE month_end <= '2026-06-30'
