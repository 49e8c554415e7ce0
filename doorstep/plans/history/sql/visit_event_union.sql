SELECT DISTINCT *
FROM (
    SELECT visit_id, id AS event_id, account_id, helper_id, action, 'visit_event' AS event_source,
        reason_code, reason_description, inserted_at, updated_at,
        if(action = 'flagged', NULL, COLUMNS('^data_.*')) AS '\0'
    FROM visit_events
    UNION ALL BY NAME
    SELECT visit_id, id AS event_id, source_table AS event_source, inserted_at, updated_at,
        type AS action, notification_name AS reason_code,
        if(starts_with(recipient, 'Account '), recipient[9:], NULL) AS account_id
    FROM contact_logs
    WHERE source_table = 'communication_logs' AND type = 'PN'
    UNION ALL BY NAME
    SELECT visit_id, id AS event_id, source_table AS event_source, inserted_at, updated_at,
        'vs_comment' AS action, creator_id AS account_id,
        -- DuckDB's upper() does not expand letters that become two.
        regexp_extract(upper(replace(replace(content, 'ß', 'SS'), 'ﬁ', 'FI')),
            '(^|[^A-Z])(VS[A-Z_)-]+)', 2) AS reason_code
    FROM contact_logs
    WHERE source_table = 'visit_comments' AND reason_code <> ''
    UNION ALL BY NAME
    SELECT (try_cast(params AS JSON) ->> 'visit_id') AS visit_id, id AS event_id,
        source_table AS event_source, inserted_at, updated_at, type AS action,
        upper(status) AS reason_code, (try_cast(params AS JSON) ->> 'reason') AS reason_description
    FROM contact_logs
    WHERE source_table = 'ivr_calls'
    UNION ALL BY NAME
    SELECT visit_id, id AS event_id, 'segment_events' AS event_source, event_name AS action,
        user_id AS account_id, context_traits_helper_id AS helper_id,
        original_timestamp AS inserted_at, original_timestamp AS updated_at
    FROM app_events
    WHERE event_name IN ('cancel_visit_button_clicked', 'yes_cancel_clicked')
)
WHERE visit_id IN (SELECT id FROM visits WHERE inserted_at > TIMESTAMP '2022-02-01')
