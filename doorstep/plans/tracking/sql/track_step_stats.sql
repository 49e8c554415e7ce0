-- uses: steps, done_visits
SELECT visit_id, coalesce(steps.phase, 'all') AS phase,
    count(*) AS nodes_count,
    avg(seconds) AS avg_seconds_between_nodes,
    avg(meters) AS avg_meters_between_nodes,
    max(seconds) AS max_seconds_between_nodes,
    max(meters) AS max_meters_between_nodes,
    sum(meters) AS total_nodes_distance_meters,
    round(sum(round(meters * 1000)) / 160900) / 10 AS total_nodes_distance_miles,
    quantile_cont(seconds, 0.1) AS sec_p10,
    quantile_cont(seconds, 0.25) AS sec_p25,
    quantile_cont(seconds, 0.5) AS sec_p50,
    quantile_cont(seconds, 0.75) AS sec_p75,
    quantile_cont(seconds, 0.9) AS sec_p90
FROM steps
SEMI JOIN done_visits USING (visit_id)
GROUP BY visit_id, ROLLUP (steps.phase)
