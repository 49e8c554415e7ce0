SELECT DISTINCT ON (id) id, event_name, visit_id, event_timestamp, received_at
FROM app_events
ORDER BY received_at DESC, event_name DESC, visit_id DESC NULLS LAST,
    event_timestamp DESC NULLS LAST
