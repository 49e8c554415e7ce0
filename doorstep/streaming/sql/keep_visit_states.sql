-- uses: changes
SELECT visit_id, arg_max(state_after, n) AS state, arg_max(helper_id_after, n) AS helper_id,
    arg_max(is_virtual_after, n) AS is_virtual, arg_max(scheduled_for_after, n) AS scheduled_for,
    last(action ORDER BY n) AS last_action, max(inserted_at) AS last_event_at
FROM changes
GROUP BY visit_id
