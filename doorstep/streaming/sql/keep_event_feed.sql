FROM (
    SELECT 'visit_event' AS event_source, id AS event_id, visit_id, action, inserted_at AS event_at
    FROM visit_events
    UNION
    SELECT source_table, id, visit_id, type, inserted_at
    FROM contact_logs WHERE source_table = 'communication_logs' AND type = 'PN'
    UNION
    SELECT 'segment_events', id, visit_id, event_name, original_timestamp
    FROM app_events WHERE event_name IN ('cancel_visit_button_clicked', 'yes_cancel_clicked')
)
WHERE visit_id IS NOT NULL
