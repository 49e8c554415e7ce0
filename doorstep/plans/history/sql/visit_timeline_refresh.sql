-- uses: changes
SELECT event_id, visit_id, n AS event_number,
    lag(state_after IGNORE NULLS) OVER w AS status_at_event,
    last_value(state_after IGNORE NULLS) OVER w AS status_after_event,
    lead(inserted_at) OVER w AS event_valid_until
FROM changes
WINDOW w AS (PARTITION BY visit_id ORDER BY n)
