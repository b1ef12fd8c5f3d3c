-- uses: vendor_dim
SELECT work_order_id, property_id, unit_id, vendor_id, opened_at, first_response_at, closed_at,
       lower(trim(status)) AS work_order_status, lower(trim(priority)) AS priority,
       lower(trim(category)) AS category, lower(trim(maintenance_type)) AS maintenance_type,
       labor_cost, material_cost, vendor_cost, labor_cost + material_cost + vendor_cost AS total_cost,
       source_system, source_record_id, source_loaded_at
FROM work_orders SEMI JOIN vendor_dim USING (vendor_id)
WHERE opened_at = least(opened_at, first_response_at, closed_at)
  AND COLUMNS(['labor_cost', 'material_cost', 'vendor_cost']) >= 0
