-- uses: maintenance_monthly
SELECT *, 100 * work_order_count / nullif(active_rentable_units, 0) AS work_orders_per_100_units,
       100 * reactive_count / nullif(work_order_count, 0) AS reactive_pct
FROM (
    SELECT month_start_date, sum(work_order_count)::BIGINT AS work_order_count,
           sum(reactive_count)::BIGINT AS reactive_count, sum(active_rentable_units)::BIGINT AS active_rentable_units
    FROM maintenance_monthly
    GROUP BY ALL
)
