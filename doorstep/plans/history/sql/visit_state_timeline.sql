-- uses: changes
SELECT event_id, visit_id, inserted_at AS event_inserted_at,
    lag(state_after IGNORE NULLS) OVER w AS visit_status_at_event,
    last_value(state_after IGNORE NULLS) OVER w AS visit_status_after_event,
    lag(is_virtual_after IGNORE NULLS) OVER w AS is_virtual_at_event,
    last_value(is_virtual_after IGNORE NULLS) OVER w AS is_virtual_after_event,
    lag(favorite_helpers_only_after IGNORE NULLS) OVER w AS favorite_helpers_only_at_event,
    last_value(favorite_helpers_only_after IGNORE NULLS) OVER w
        AS favorite_helpers_only_after_event,
    coalesce(lead(inserted_at) OVER w, TIMESTAMP '2122-05-01') AS event_valid_until
FROM changes
WINDOW w AS (PARTITION BY visit_id ORDER BY n)
