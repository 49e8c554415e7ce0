WITH kept AS (
    SELECT *, inserted_at::DATE AS change_date,
        count(*) OVER (PARTITION BY member_id, change_date) AS log_rows
    FROM member_status_log
    QUALIFY 1 = row_number() OVER (
        PARTITION BY member_id, change_date, old_status, new_status ORDER BY inserted_at, id)
)
SELECT member_id, change_date, log_rows, count(*) AS distinct_changes,
    first(old_status ORDER BY inserted_at, id) AS bod_state,
    last(new_status ORDER BY inserted_at, id) AS eod_state,
    coalesce(string_agg(old_status || ' -> ' || new_status, ' ::: ' ORDER BY inserted_at, id), '')
        AS state_changes
FROM kept
GROUP BY ALL
