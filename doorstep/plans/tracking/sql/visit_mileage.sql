-- uses: done_visits, last_records
WITH markers AS (
    SELECT visit_id, type, count(*) AS nodes, max(inserted_at) AS latest, max(odometer) AS meters
    FROM visit_path_nodes
    GROUP BY ALL
)
SELECT visit_id,
    c.nodes AS commute_nodes, c.latest AS commute_node_at, c.meters AS commute_odometer,
    s.nodes AS start_nodes, s.latest AS start_node_at, s.meters AS start_odometer,
    e.nodes AS complete_nodes, e.latest AS complete_node_at, e.meters AS complete_odometer,
    (s.meters - c.meters) / 1609 AS commute_miles_odometer,
    (e.meters - s.meters) / 1609 AS in_visit_miles_odometer,
    commute_miles AS commute_miles_app_calc,
    path_meters / 1609 AS in_visit_miles_app_calc
FROM done_visits
LEFT JOIN (FROM markers WHERE type = 'commute') c USING (visit_id)
LEFT JOIN (FROM markers WHERE type = 'start') s USING (visit_id)
LEFT JOIN (FROM markers WHERE type = 'complete') e USING (visit_id)
LEFT JOIN last_records USING (visit_id)
