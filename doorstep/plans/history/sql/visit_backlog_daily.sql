-- uses: changes
WITH daily AS (
    SELECT day::DATE AS date, visit_id, arg_max(state_after, n) AS state,
        arg_max(state_after, n) FILTER (inserted_at < day) AS day_before
    FROM generate_series(DATE '2022-01-01', DATE '2022-04-30', INTERVAL 1 DAY) AS days (day)
    JOIN changes ON inserted_at::DATE <= day AND state_after IS NOT NULL
    GROUP BY ALL
)
SELECT date, state, count(*) AS visit_count,
    count(*) FILTER (state IS DISTINCT FROM day_before) AS entered
FROM daily
GROUP BY ALL
