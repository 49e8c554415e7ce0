WITH daily AS (
    SELECT member_id, day::DATE AS date, arg_max(active, (inserted_at, id)) AS today,
        coalesce(arg_max(active, (inserted_at, id)) FILTER (inserted_at < day), false) AS yesterday
    FROM generate_series(DATE '2021-07-01', DATE '2022-04-30', INTERVAL 1 DAY) AS days (day)
    JOIN (SELECT *, starts_with(new_status, 'active') IS TRUE AS active FROM member_status_log)
        ON inserted_at::DATE <= day
    GROUP BY ALL
)
SELECT organization_name, date, count(*) AS member_count, count(*) FILTER (today) AS active_members,
    count(*) FILTER (today > yesterday) AS activated, count(*) FILTER (today < yesterday) AS lost
FROM daily
LEFT JOIN members m ON m.id = member_id
GROUP BY ALL
