WITH checked AS (
    SELECT 'visit_events' AS table_name, id, visit_id, data_after_change IS NOT NULL
        AND json_type(try_cast(data_after_change AS JSON)) IS DISTINCT FROM 'OBJECT' AS bad
    FROM visit_events
    UNION ALL
    SELECT 'visit_path_nodes', id::TEXT, visit_id, lon + lat IS NULL OR (lon = 0 AND lat = 0)
    FROM visit_path_nodes
    UNION ALL
    SELECT 'visit_records', id::TEXT, visit_id, valid_until < inserted_at FROM visit_records
    UNION ALL
    SELECT 'app_events', id, visit_id,
        (original_timestamp <= received_at + INTERVAL 24 HOUR) IS NOT TRUE
    FROM app_events
)
SELECT table_name, unnest(['repeated_id', 'unknown_visit', 'bad_value']) AS check_name,
    count(id) AS total_rows,
    unnest([
        count(id) - count(DISTINCT id),
        count(visit_id) FILTER (visit_id NOT IN (SELECT id FROM visits)),
        count(*) FILTER (bad)
    ]) AS failed_rows
FROM unnest(['visit_events', 'visit_path_nodes', 'visit_records', 'app_events']) AS t (table_name)
LEFT JOIN checked USING (table_name)
GROUP BY table_name
