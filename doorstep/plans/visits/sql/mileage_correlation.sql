-- uses: done_visits, last_records
WITH measured AS (FROM done_visits LEFT JOIN last_records USING (visit_id))
SELECT associate_type, measure, count(x + y) AS pair_count,
    if(isfinite(corr(x, y)), round(corr(x, y), 2), NULL) AS correlation
FROM (
    SELECT associate_type, 'in_visit' AS measure, path_meters AS x, visit_distance AS y
    FROM measured
    UNION ALL
    SELECT associate_type, 'commute', commute_miles, epoch(started_at - commute_started_at)
    FROM measured
)
GROUP BY ALL
