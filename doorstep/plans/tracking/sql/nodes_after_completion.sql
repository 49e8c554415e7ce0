SELECT visit_id, count(*) AS nodes_count,
    count(*) FILTER (n.inserted_at > completed_at) AS recorded_after,
    count(*) FILTER (n.inserted_at <= completed_at AND n.updated_at > completed_at)
        AS delivered_after,
    greatest(max(epoch(n.inserted_at - completed_at)), 0) AS overrun_seconds,
    max(epoch(n.updated_at - n.inserted_at)) AS max_delay_seconds
FROM visit_path_nodes n
JOIN visits v ON v.id = n.visit_id AND completed_at IS NOT NULL
GROUP BY visit_id
