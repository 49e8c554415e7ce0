WITH log AS (
    SELECT *, CASE WHEN starts_with(new_status, 'active') THEN 'active'
        WHEN new_status IN ('inactive', 'ineligible') THEN new_status ELSE 'other' END AS status
    FROM member_status_log
)
SELECT v.id AS visit_id, member_id,
    coalesce(arg_max(status, (l.inserted_at, l.id)) FILTER (l.inserted_at <= started_at), 'unknown')
        AS member_status,
    max(l.inserted_at) FILTER (l.inserted_at <= started_at) AS status_logged_at,
    min(l.inserted_at) FILTER (l.inserted_at > started_at AND status = 'active') AS next_active_at
FROM visits v
LEFT JOIN log l USING (member_id)
WHERE state IN ('completed', 'reviewed') AND member_id IS NOT NULL AND started_at IS NOT NULL
GROUP BY v.id, member_id
HAVING member_status <> 'active'
