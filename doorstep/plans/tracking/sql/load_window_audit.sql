WITH covered AS (
    SELECT load_name, id, completed_at, scheduled_for::DATE AS scheduled_date,
        scheduled_date + run_at AS first_run_at, first_run_at + to_days(days - 1) AS last_run_at
    FROM visits, (VALUES ('location_metrics', 1, TIME '23:00'), ('node_activity', 2, TIME '04:21'))
        loads(load_name, days, run_at)
    WHERE state IN ('completed', 'reviewed') AND NOT is_virtual
), judged AS (
    SELECT *, coalesce(completed_at > last_run_at, false) AS missed,
        (SELECT count(*) FROM visit_path_nodes n
            WHERE n.visit_id = covered.id AND n.updated_at > last_run_at) AS late,
        greatest(first_run_at, completed_at, (SELECT max(updated_at) FROM visit_path_nodes n
            WHERE n.visit_id = covered.id)) AS settled_at
    FROM covered WHERE last_run_at < TIMESTAMP '2022-05-01'
)
SELECT load_name, scheduled_date, last_run_at, count(*) AS visit_count,
    count(*) FILTER (missed) AS missed_visits, count(*) FILTER (NOT missed AND late > 0) AS stale_visits,
    sum(late)::BIGINT AS late_nodes,
    max(1 + ceil((epoch_us(settled_at) - epoch_us(first_run_at)) / 86400e6))::INT AS window_days_needed
FROM judged GROUP BY ALL
