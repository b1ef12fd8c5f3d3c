-- uses: renewal_turnover, vacancy_episodes
SELECT *, row_number() OVER (ORDER BY -average_vacancy_days, property_id) AS vacancy_rank
FROM (
    SELECT property_id, property_name, count() AS completed_expirations, count() FILTER (is_renewal) AS renewals,
           count() FILTER (is_turnover) AS turnovers, 100 * renewals / count() AS renewal_rate_pct
    FROM renewal_turnover
    GROUP BY property_id, property_name
) r, LATERAL (
    SELECT count() AS vacancy_episode_count, avg(vacancy_days) AS average_vacancy_days,
           max(vacancy_days) AS longest_vacancy_days
    FROM vacancy_episodes v
    WHERE v.property_id = r.property_id
)
