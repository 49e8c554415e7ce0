WITH entries AS (
    SELECT DISTINCT issue_id, updated_at, value
    FROM issue_field_history
    WHERE trim(field_id, ' ') = 'status' AND value IS NOT NULL
        AND updated_at < TIMESTAMP '2022-05-01'
), timed AS (
    SELECT *, lead(value) OVER w AS next_value,
        epoch(lead(updated_at, 1, TIMESTAMP '2022-05-01') OVER w - updated_at) / 3600 AS lasted
    FROM entries
    WINDOW w AS (PARTITION BY issue_id ORDER BY updated_at, value)
)
SELECT issue_id, min(updated_at) AS opened_at,
    last(value ORDER BY updated_at, value) AS current_status,
    min(updated_at) FILTER (value = 'closed') AS first_closed_at,
    sum(if(value IN ('waiting', 'closed'), 0, lasted)) AS hours_working,
    sum(if(value = 'waiting', lasted, 0)) AS hours_waiting,
    count(*) FILTER (value = 'closed' AND next_value <> 'closed') AS reopenings
FROM timed
GROUP BY issue_id
