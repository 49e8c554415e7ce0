-- uses: changes
SELECT event_id, visit_id, e.helper_id, e.inserted_at AS accepted_at,
    lead(action, 1, 'open') OVER w AS outcome, lead(e.inserted_at) OVER w AS ended_at,
    epoch(ended_at - accepted_at) / 3600 AS hours_held,
    if(outcome = 'helper_cancelled', epoch(scheduled_for - ended_at) / 3600, NULL) AS notice_hours,
    coalesce(notice_hours < 24, false) AS late_cancel
FROM changes e
LEFT JOIN visits v ON v.id = visit_id
WHERE action IN ('accepted', 'helper_cancelled', 'cancelled', 'expired', 'terminated', 'completed')
WINDOW w AS (PARTITION BY visit_id ORDER BY n)
QUALIFY action = 'accepted'
