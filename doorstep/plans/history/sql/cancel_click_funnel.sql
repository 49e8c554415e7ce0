WITH attempts AS (
    SELECT a.visit_id, a.user_id, a.original_timestamp AS tapped, min(c.original_timestamp) AS yes
    FROM app_events a
    LEFT JOIN app_events c ON c.event_name = 'yes_cancel_clicked'
        AND c.visit_id = a.visit_id AND c.user_id = a.user_id
        AND epoch(c.original_timestamp - a.original_timestamp) BETWEEN 0 AND 600
    WHERE a.event_name = 'cancel_visit_button_clicked'
        AND a.visit_id IS NOT NULL AND a.user_id IS NOT NULL AND a.original_timestamp IS NOT NULL
    GROUP BY ALL
), followed AS (
    SELECT a.*, min(e.inserted_at) AS withdrawn
    FROM attempts a
    LEFT JOIN visit_events e ON action = 'helper_cancelled' AND e.visit_id = a.visit_id
        AND account_id = user_id AND epoch(e.inserted_at - yes) BETWEEN 0 AND 600
    GROUP BY ALL
)
SELECT date_trunc('week', tapped)::DATE AS week_date, count(*) AS attempts, count(yes) AS confirmed,
    count(withdrawn) AS cancelled, count(withdrawn) / count(*) AS cancel_rate
FROM followed
GROUP BY ALL
