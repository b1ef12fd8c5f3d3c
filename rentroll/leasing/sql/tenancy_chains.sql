-- uses: lease_facts
WITH RECURSIVE chain AS (
    SELECT l AS lease, l AS first_lease, 0 AS links
    FROM lease_facts l
    ANTI JOIN lease_facts p
      ON l.renewal_of_lease_id = p.lease_id AND l.tenant_id = p.tenant_id AND p.lease_start_date < l.lease_start_date
    UNION ALL
    SELECT n, first_lease, links + 1
    FROM chain JOIN lease_facts n
      ON n.renewal_of_lease_id = lease.lease_id AND n.tenant_id = lease.tenant_id
     AND lease.lease_start_date < n.lease_start_date
)
SELECT lease.lease_id, lease.tenant_id, first_lease.lease_id AS first_lease_id, links AS renewal_number,
       first_lease.lease_start_date AS tenancy_start_date,
       (lease.lease_end_date - tenancy_start_date + 1)::INT AS tenure_days,
       lease.monthly_rent - first_lease.monthly_rent AS rent_change
FROM chain
