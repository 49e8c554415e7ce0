-- uses: done_visits
WITH covered AS (
    SELECT helper_id, date_trunc('week', started_at)::DATE AS week_date,
        count(DISTINCT floor(epoch(n.inserted_at - started_at) / 300))
            / ceil(epoch(completed_at - started_at) / 300) AS coverage
    FROM done_visits v
    LEFT JOIN visit_path_nodes n ON n.visit_id = v.visit_id AND lon + lat IS NOT NULL
        AND n.inserted_at >= started_at AND n.inserted_at < completed_at
    WHERE helper_id IS NOT NULL AND started_at < completed_at
    GROUP BY v.visit_id, helper_id, started_at, completed_at
), weeks AS (
    SELECT helper_id, week_date, count(*) AS visit_count, avg(coverage) AS mean_coverage,
        count(*) FILTER (coverage = 0) AS untracked_visits,
        count(*) FILTER (coverage < 0.5) AS poor_visits
    FROM covered
    GROUP BY ALL
)
SELECT w.*, p.mean_coverage AS previous_mean_coverage
FROM weeks w
LEFT JOIN weeks p ON p.helper_id = w.helper_id AND p.week_date = w.week_date - 7
