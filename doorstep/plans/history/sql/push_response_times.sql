SELECT notification_name, count(*) AS pushes, count(wait) AS answered,
    quantile_cont(wait, 0.5) AS median_minutes, quantile_cont(wait, 0.9) AS p90_minutes
FROM (
    SELECT p.id, notification_name, min(epoch(e.inserted_at - p.inserted_at)) / 60 AS wait
    FROM contact_logs p
    LEFT JOIN visit_events e ON action = 'accepted' AND e.visit_id = p.visit_id
        AND recipient = 'Account ' || account_id
        AND epoch(e.inserted_at - p.inserted_at) BETWEEN 0 AND 86400
    WHERE source_table = 'communication_logs' AND type = 'PN' AND p.visit_id IS NOT NULL
        AND starts_with(recipient, 'Account ')
    GROUP BY ALL
)
GROUP BY ALL
