-- uses: done_visits, account_facts
WITH clicks AS (
    SELECT visit_id, action, inserted_at AS clicked, coalesce(is_admin, false) AS by_admin
    FROM visit_events
    LEFT JOIN account_facts USING (account_id)
    QUALIFY row_number() OVER (PARTITION BY visit_id, action ORDER BY inserted_at DESC, id DESC) = 1
)
SELECT visit_id,
    c.clicked AS commute_started_at, c.by_admin AS commute_started_intervention,
    s.clicked AS visit_started_at, s.by_admin AS visit_started_intervention,
    e.clicked AS visit_completed_at, e.by_admin AS visit_completed_intervention,
    greatest(c.by_admin, s.by_admin, e.by_admin, false) AS intervention,
    round(epoch(s.clicked - c.clicked) / 6) / 10 AS commute_minutes,
    round(epoch(e.clicked - s.clicked) / 6) / 10 AS visit_minutes
FROM done_visits
LEFT JOIN (FROM clicks WHERE action = 'commute_started') c USING (visit_id)
LEFT JOIN (FROM clicks WHERE action = 'started') s USING (visit_id)
LEFT JOIN (FROM clicks WHERE action = 'completed') e USING (visit_id)
