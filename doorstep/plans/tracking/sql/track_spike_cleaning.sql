WITH located AS (
    SELECT id, visit_id, account_id, inserted_at,
        [cos(radians(lat)) * cos(radians(lon)), cos(radians(lat)) * sin(radians(lon)),
            sin(radians(lat))] AS point,
        coalesce(accuracy > 100, false) OR (lon = 0 AND lat = 0) AS poor
    FROM visit_path_nodes
    WHERE lon + lat IS NOT NULL
), speeds AS (
    SELECT *, 2 * 6371008.8 * asin(list_distance(point, lag(point) OVER track) / 2)
        > 60 * greatest(1, epoch(inserted_at - lag(inserted_at) OVER track)) AS fast
    FROM located
    WHERE NOT poor
    WINDOW track AS (PARTITION BY visit_id, account_id ORDER BY inserted_at, id)
), kept AS (
    FROM speeds
    WINDOW track AS (PARTITION BY visit_id, account_id ORDER BY inserted_at, id)
    QUALIFY (fast AND lead(fast) OVER track) IS NOT TRUE
), measured AS (
    SELECT *, 2 * 6371008.8 * asin(list_distance(point, lag(point) OVER track) / 2) AS meters
    FROM (SELECT *, true AS raw FROM located UNION ALL BY NAME SELECT *, false AS raw FROM kept)
    WINDOW track AS (PARTITION BY raw, visit_id, account_id ORDER BY inserted_at, id)
)
SELECT visit_id, account_id, count(*) FILTER (raw) AS node_count,
    count(*) FILTER (poor) AS poor_nodes,
    node_count - poor_nodes - count(*) FILTER (NOT raw) AS spike_nodes,
    coalesce(sum(meters) FILTER (raw), 0) AS raw_meters,
    coalesce(sum(meters) FILTER (NOT raw), 0) AS clean_meters
FROM measured
GROUP BY visit_id, account_id
