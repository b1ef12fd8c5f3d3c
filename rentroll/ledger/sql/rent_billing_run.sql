-- uses: lease_facts
SELECT DISTINCT ON (unit_id, day)
       'RENT-' || unit_id || strftime(day, '-%Y%m') AS charge_id, unit_id, day::DATE AS due_date, lease_id,
       property_id, tenant_id, 'rent' AS charge_type, monthly_rent AS amount, day + INTERVAL 5 MINUTE AS posted_at
FROM lease_facts
JOIN range(DATE '2023-07-01', DATE '2026-07-01', INTERVAL 1 MONTH) billing(day)
  ON day BETWEEN lease_start_date AND lease_end_date
WHERE unit_id IS NOT NULL
ORDER BY lease_start_date, lease_id
