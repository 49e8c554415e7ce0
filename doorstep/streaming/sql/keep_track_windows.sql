SELECT visit_id, time_bucket(INTERVAL 5 MINUTE, inserted_at) AS window_start,
    count(*) AS node_count, count(*) FILTER (is_moving) AS moving_nodes,
    avg(accuracy) AS mean_accuracy
FROM visit_path_nodes
WHERE epoch(updated_at - inserted_at) BETWEEN 0 AND 7200
GROUP BY ALL
