-- uses: category_monthly
SELECT *, row_number() OVER (ORDER BY -month_over_month_change, category) AS mover_rank
FROM (
    SELECT category, month_start_date, sum(work_order_count)::BIGINT AS work_order_count,
           sum(work_order_month_over_month_change)::BIGINT AS month_over_month_change,
           sum(total_cost)::DECIMAL(18, 2) AS total_cost
    FROM (FROM category_monthly QUALIFY month_start_date = max(month_start_date) OVER ())
    GROUP BY ALL
)
