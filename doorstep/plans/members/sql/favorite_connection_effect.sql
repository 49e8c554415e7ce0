-- uses: connections, done_visits
WITH pairs AS (
    SELECT member_id, helper_id, min(valid_from) AS t
    FROM connections
    WHERE helper_id IS NOT NULL AND valid_from IS NOT NULL
    GROUP BY ALL
), counted AS (
    SELECT member_id, helper_id, t, count(*) FILTER (completed_at <= t) AS so_far,
        count(*) FILTER (completed_at > t - INTERVAL 28 DAY AND completed_at <= t) AS earlier,
        count(*) FILTER (completed_at > t AND completed_at <= t + INTERVAL 28 DAY) AS later
    FROM pairs
    LEFT JOIN done_visits USING (member_id, helper_id)
    GROUP BY ALL
)
SELECT date_trunc('month', t)::DATE AS connect_month,
    ['0', '1', '2', '≥3'][least(so_far, 3) + 1] AS prior_visits, count(*) AS pair_count,
    sum(earlier)::BIGINT AS visits_before, sum(later)::BIGINT AS visits_after,
    count(*) FILTER (later > 0) AS returning_pairs
FROM counted
GROUP BY ALL
