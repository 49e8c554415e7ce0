WITH gaps AS (
    SELECT id AS node_id, visit_id,
        lag(inserted_at) OVER (PARTITION BY visit_id ORDER BY inserted_at, id) AS gap_start,
        inserted_at AS gap_end, epoch(gap_end - gap_start) AS gap_seconds
    FROM visit_path_nodes
), fences AS (
    SELECT visit_id,
        4 * quantile_cont(gap_seconds, 0.75) - 3 * quantile_cont(gap_seconds, 0.25) AS fence_seconds
    FROM gaps
    GROUP BY visit_id
)
FROM gaps JOIN fences USING (visit_id)
WHERE gap_seconds > 300 AND gap_seconds > fence_seconds + 1e-7
