SELECT id AS visit_id, completed_at,
    row_number() OVER (ORDER BY completed_at DESC, id DESC) AS recency_rank,
    if(count(observed_duration_mins) OVER w >= 15, avg(observed_duration_mins) OVER w, NULL)
        AS mean_duration_mins,
    if(count(visit_distance) OVER w >= 15, avg(visit_distance) OVER w, NULL) AS mean_visit_distance
FROM visits
WHERE completed_at IS NOT NULL
WINDOW w AS (ORDER BY completed_at, id ROWS 19 PRECEDING)
QUALIFY row_number() OVER (ORDER BY completed_at, id) > 20
