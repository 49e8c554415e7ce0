WITH clocked AS (
    FROM visits WHERE state IN ('completed', 'reviewed') AND started_at < completed_at
), shared AS (
    SELECT a.id, a.helper_id, greatest(a.started_at, b.started_at) AS since,
        least(a.completed_at, b.completed_at) AS until,
        max(until) OVER (PARTITION BY a.id ORDER BY since, b.id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS counted
    FROM clocked a
    JOIN clocked b ON a.helper_id = b.helper_id AND a.id <> b.id
        AND a.started_at < b.completed_at AND b.started_at < a.completed_at
)
SELECT id AS visit_id, helper_id, count(*) AS overlapping_visits,
    sum(greatest(0, epoch(until - greatest(since, counted)))) / 60 AS overlap_minutes
FROM shared
GROUP BY ALL
