SELECT floor(lon * 50)::BIGINT AS cell_x, floor(lat * 50)::BIGINT AS cell_y,
    count(*) AS driving_nodes, count(*) FILTER (wait > 300) AS dropouts,
    count(DISTINCT visit_id) FILTER (wait > 300) AS dropout_visits,
    dropouts / driving_nodes AS dropout_rate, max(wait) FILTER (wait > 300) AS longest_gap_seconds
FROM (
    SELECT *, epoch(lead(inserted_at) OVER track - inserted_at) AS wait
    FROM visit_path_nodes
    WINDOW track AS (PARTITION BY visit_id ORDER BY inserted_at, id)
)
WHERE activity_type = 'in_vehicle' AND lon + lat + wait IS NOT NULL
GROUP BY cell_x, cell_y
HAVING dropouts > 0
