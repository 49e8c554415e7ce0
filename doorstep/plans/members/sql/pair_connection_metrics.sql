-- uses: connections, done_visits
WITH spans AS (
    SELECT member_id, helper_id, completed_at,
        coalesce(lead(completed_at) OVER (PARTITION BY member_id ORDER BY completed_at, visit_id),
            TIMESTAMP '9999-09-09') AS until,
        row_number() OVER pair AS number, lead(completed_at) OVER pair AS next_of_pair
    FROM done_visits
    WINDOW pair AS (PARTITION BY member_id, helper_id ORDER BY completed_at, visit_id)
), totals AS (
    SELECT member_id, helper_id, count(*) AS n, max(completed_at) AS latest
    FROM done_visits
    GROUP BY ALL
)
SELECT c.*, coalesce(n, 0) AS completed_visits,
    ['0', '1', '2', '≥3'][least(completed_visits, 3) + 1] AS completed_visits_grouping,
    latest AS latest_visit_completed_at, next_of_pair AS first_completed_at_after_connection,
    number AS visits_completed_at_connect,
    dense_rank() OVER (PARTITION BY c.member_id, c.helper_id ORDER BY valid_from) AS connection_rank
FROM connections c
LEFT JOIN totals t ON t.member_id = c.member_id AND t.helper_id = c.helper_id
LEFT JOIN spans s ON s.member_id = c.member_id AND s.helper_id = c.helper_id
    AND valid_from BETWEEN completed_at AND until
