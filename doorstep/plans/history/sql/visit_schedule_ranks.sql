-- uses: changes
SELECT event_id, visit_id, known AS scheduled_for_at_event, planned AS scheduled_for_after_event,
    count(*) FILTER (action = 'inserted' OR known IS DISTINCT FROM planned)
        OVER (PARTITION BY visit_id ORDER BY n) AS scheduled_rank,
    epoch(date_trunc('second', known) - date_trunc('second', inserted_at)) / 3600
        AS hrs_event_to_scheduled_for_at_event
FROM (
    SELECT *, last_value(scheduled_for_after IGNORE NULLS) OVER w AS planned,
        coalesce(lag(scheduled_for_after IGNORE NULLS) OVER w, scheduled_for_after) AS known
    FROM changes
    WINDOW w AS (PARTITION BY visit_id ORDER BY n)
)
