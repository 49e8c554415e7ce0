-- uses: changes
WITH contacts AS (
    SELECT id, source_table, type, inserted_at,
        if(source_table = 'ivr_calls', (try_cast(params AS JSON) ->> 'visit_id'), visit_id) AS visit
    FROM contact_logs
    WHERE visit IS NOT NULL
), placed AS (
    SELECT id, source_table, type, visit, arg_max(state_after, n) AS visit_status
    FROM contacts c
    LEFT JOIN changes e ON e.visit_id = c.visit AND e.inserted_at <= c.inserted_at
    GROUP BY ALL
)
SELECT source_table, type, visit_status, count(*) AS contact_count,
    count(DISTINCT visit) AS visit_count
FROM placed
GROUP BY ALL
