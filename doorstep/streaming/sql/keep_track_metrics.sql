-- uses: steps
SELECT visit_id, count(*) AS nodes_count, min(inserted_at) AS first_node_at,
    max(inserted_at) AS last_node_at, max(seconds) AS max_seconds_between_nodes,
    sum(meters) AS total_nodes_distance_meters, count(complete_at) > 0 AS is_complete
FROM steps
GROUP BY visit_id
