WITH sound AS (
    FROM leases
    WHERE lease_start_date <= lease_end_date AND monthly_rent >= 0 AND ifnull(move_in_date <= move_out_date, true)
)
SELECT l.* EXCLUDE (status, outcome, source_system, source_record_id, source_loaded_at, is_synthetic),
       lower(trim(l.outcome)) AS lease_outcome, l.source_system, l.source_record_id, l.source_loaded_at
FROM sound l
ANTI JOIN sound e
  ON e.unit_id = l.unit_id AND (e.lease_start_date, e.lease_id) < (l.lease_start_date, l.lease_id)
 AND e.lease_start_date < l.lease_end_date AND e.lease_end_date > l.lease_start_date
