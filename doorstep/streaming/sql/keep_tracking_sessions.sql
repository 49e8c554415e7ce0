SELECT account_id, min(inserted_at) AS session_start, max(inserted_at) AS session_end,
    count(*) AS node_count, count(type) AS marker_nodes
FROM (
    SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY account_id ORDER BY inserted_at) AS n
    FROM (
        SELECT *, epoch(inserted_at - lag(inserted_at) OVER w) AS gap
        FROM visit_path_nodes
        WHERE account_id IS NOT NULL
        WINDOW w AS (PARTITION BY account_id ORDER BY inserted_at)
    )
)
GROUP BY account_id, n
