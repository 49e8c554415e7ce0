WITH taps AS (
    FROM (SELECT DISTINCT id, visit_id, event_timestamp, longitude, latitude FROM app_events)
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT t.id AS event_id, t.visit_id, n.id AS node_id,
    epoch(n.inserted_at - event_timestamp) AS offset_seconds,
    2 * 6371008.8 * asin(sqrt(sin(radians(lat - latitude) / 2) ** 2
        + cos(radians(lat)) * cos(radians(latitude)) * sin(radians(lon - longitude) / 2) ** 2))
        AS meters
FROM taps t
LEFT JOIN visit_path_nodes n ON n.visit_id = t.visit_id AND lon + lat IS NOT NULL
    AND abs(epoch(n.inserted_at - event_timestamp)) <= 300
QUALIFY row_number() OVER (PARTITION BY t ORDER BY abs(offset_seconds), n.inserted_at, n.id) = 1
