-- uses: done_visits
SELECT day::DATE AS scheduled_date, (DATE '2022-04-30' - day::DATE)::INTEGER AS day_offset,
    count(DISTINCT n.visit_id) AS visit_count, count(n.id) AS node_count,
    max(n.inserted_at) AS last_node_at
FROM generate_series(DATE '2022-01-01', DATE '2022-04-30', INTERVAL 1 DAY) AS days (day)
LEFT JOIN done_visits v ON v.scheduled_for::DATE = day
LEFT JOIN visit_path_nodes n ON n.visit_id = v.visit_id
GROUP BY day
