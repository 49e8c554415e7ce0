-- uses: changes
WITH log AS (
    SELECT visit_id AS id, arg_max(state_after, n) AS state,
        arg_max(scheduled_for_after, n) AS scheduled_for
    FROM changes
    GROUP BY visit_id
)
SELECT coalesce(v.id, log.id) AS visit_id,
    CASE WHEN v.id IS NULL THEN 'no_visit'
        WHEN log.id IS NULL THEN 'no_events'
        WHEN v.state IS DISTINCT FROM log.state THEN 'state'
        WHEN v.scheduled_for IS DISTINCT FROM log.scheduled_for THEN 'scheduled_for' END AS problem,
    v.state AS table_state, log.state AS log_state,
    v.scheduled_for AS table_scheduled_for, log.scheduled_for AS log_scheduled_for
FROM visits v
FULL JOIN log ON log.id = v.id
WHERE problem IS NOT NULL
