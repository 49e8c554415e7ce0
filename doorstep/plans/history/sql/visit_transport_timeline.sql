-- uses: changes
SELECT event_id, visit_id, lag(need) OVER (PARTITION BY visit_id ORDER BY n) AS transpo_at_event,
    need AS transpo_after_event
FROM (
    SELECT *, if(arg_max(required_vehicle_type_after IS NOT NULL, n)
        FILTER (required_vehicle_type_after IS DISTINCT FROM required_vehicle_type_before)
        OVER (PARTITION BY visit_id ORDER BY n), 'Transpo', 'Non-Transpo') AS need
    FROM changes
)
