-- uses: work_order_performance
WITH targets AS (
    SELECT *, priority IN ('high', 'normal') AND opened_at >= '2025-07-01' AS is_revised,
           if(is_revised, if(priority = 'high', 2, 12), response_target_hours) AS respond,
           if(is_revised, if(priority = 'high', 12, 48), resolution_target_hours) AS resolve,
           date_diff('second', opened_at, TIMESTAMP '2026-06-30 23:59:59') / 3600 AS age
    FROM work_order_performance
),
verdicts AS (
    SELECT *, ifnull(response_hours <= respond, nullif(age <= respond, true)) AS responded,
           ifnull(resolution_hours <= resolve, nullif(age <= resolve, true)) AS resolved
    FROM targets
)
SELECT work_order_id, property_id, priority, opened_at, if(is_revised, 'revised', 'original') AS policy_version,
       respond AS response_target_hours, resolve AS resolution_target_hours,
       responded AS response_sla_met, resolved AS resolution_sla_met,
       responded IS DISTINCT FROM v.response_sla_met OR resolved IS DISTINCT FROM v.resolution_sla_met
           AS verdict_changed
FROM verdicts v
