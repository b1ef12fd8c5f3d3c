-- uses: lease_facts
SELECT lease_id, unit_id, lease_start_date, lease_end_date, lead(lease_id) OVER terms AS next_lease_id,
       lead(lease_start_date) OVER terms AS next_start_date
FROM lease_facts
WHERE unit_id IS NOT NULL
WINDOW terms AS (PARTITION BY unit_id ORDER BY lease_start_date, lease_end_date, lease_id)
QUALIFY next_start_date <= lease_end_date
