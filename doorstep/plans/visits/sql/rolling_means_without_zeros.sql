SELECT home_state, scheduled_date,
    if(count(distance) OVER w >= 2, avg(distance) OVER w, 0) AS mean_distance,
    if(count(cancellations) OVER w >= 2, avg(cancellations) OVER w, 0) AS mean_cancellations
FROM (
    SELECT m.state AS home_state, scheduled_for::DATE AS scheduled_date,
        nullif(sum(visit_distance), 0) AS distance,
        nullif(count(*) FILTER (v.state = 'cancelled'), 0) AS cancellations
    FROM visits v
    LEFT JOIN members m ON m.id = member_id
    WHERE scheduled_for IS NOT NULL
    GROUP BY ALL
)
WINDOW w AS (PARTITION BY home_state ORDER BY scheduled_date ROWS 6 PRECEDING)
QUALIFY row_number() OVER (PARTITION BY home_state ORDER BY scheduled_date) > 7
