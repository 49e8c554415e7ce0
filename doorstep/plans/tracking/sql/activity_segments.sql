WITH filled AS (
    SELECT visit_id, inserted_at, known, row_number() OVER track AS n,
        coalesce(known, lag(known IGNORE NULLS) OVER track, lead(known IGNORE NULLS) OVER track,
            'unknown') AS activity
    FROM (SELECT *, nullif(activity_type, 'unknown') AS known FROM visit_path_nodes)
    WINDOW track AS (PARTITION BY visit_id ORDER BY inserted_at, id)
), islands AS (
    SELECT *, n - row_number() OVER (PARTITION BY visit_id, activity ORDER BY n) AS island
    FROM filled
)
SELECT visit_id, row_number() OVER (PARTITION BY visit_id ORDER BY min(n)) AS segment_number,
    activity AS activity_type, min(inserted_at) AS started_at, max(inserted_at) AS ended_at,
    count(*) AS node_count, count(*) - count(known) AS filled_nodes
FROM islands
GROUP BY visit_id, activity, island
