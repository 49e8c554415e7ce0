-- uses: visit_state_timeline
WITH spells AS (
    SELECT visit_id, spell_number, visit_status_after_event AS state,
        min(event_inserted_at) AS valid_from, count(*) AS event_count
    FROM (
        SELECT *, count(*) FILTER (visit_status_at_event IS DISTINCT FROM visit_status_after_event)
            OVER (PARTITION BY visit_id ORDER BY event_inserted_at, event_id) AS spell_number
        FROM visit_state_timeline
    )
    WHERE spell_number > 0
    GROUP BY ALL
)
SELECT visit_id, spell_number, state, valid_from,
    lead(valid_from) OVER (PARTITION BY visit_id ORDER BY spell_number) AS valid_to,
    epoch(valid_to - valid_from) AS seconds, event_count
FROM spells
