WITH log AS (
    SELECT *, date_trunc('month', inserted_at)::DATE AS logged_month,
        starts_with(new_status, 'active') IS TRUE AS active
    FROM member_status_log
), months AS (
    SELECT member_id, min(logged_month) AS cohort_month,
        unnest(generate_series(cohort_month, DATE '2022-04-01', INTERVAL 1 MONTH)) AS month
    FROM log
    WHERE active
    GROUP BY member_id
), states AS (
    SELECT months.*, arg_max(active, (inserted_at, id)) AS still_active
    FROM months
    JOIN log ON log.member_id = months.member_id AND logged_month <= month
    GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
    count(*) AS cohort_size, count(*) FILTER (still_active) AS active_members,
    avg(still_active::INTEGER) AS retention
FROM states
GROUP BY ALL
