-- uses: steps
SELECT id AS node_id, visit_id,
    row_number() OVER (PARTITION BY visit_id ORDER BY inserted_at, id) AS first_node,
    row_number() OVER (PARTITION BY visit_id ORDER BY inserted_at DESC, id DESC) AS last_node,
    seconds AS seconds_between_nodes,
    meters AS meters_between_nodes,
    CASE WHEN lat <> lat0
        THEN (degrees(atan2(lon0 - lon, lat0 - lat)) + if(lat0 > lat, 360, 540)) % 360
    END AS angle_between_nodes
FROM steps
