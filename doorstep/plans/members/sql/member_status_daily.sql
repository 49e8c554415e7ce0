-- uses: member_status_day_changes
WITH periods AS (
    SELECT member_id, change_date,
        lead(change_date, 1, DATE '9999-01-01') OVER (PARTITION BY member_id ORDER BY change_date)
            AS until,
        [CASE WHEN starts_with(s, 'active') THEN 'active'
            WHEN s IN ('inactive', 'ineligible') THEN s ELSE 'other' END
            FOR s IN [bod_state, eod_state]] AS states
    FROM member_status_day_changes
)
SELECT member_id, day::DATE AS date,
    coalesce(lag(states[2]) OVER (PARTITION BY member_id ORDER BY day), states[1])
        AS bod_state_clean,
    states[2] AS eod_state_clean,
    if(day = change_date, 1, 0) AS has_state_change,
    if(day = change_date, bod_state_clean || ' -> ', '') || eod_state_clean AS delta_state,
    change_date AS state_changed_date, until AS new_status_valid_until_date,
    states[1] AS bod_state, states[2] AS eod_state,
    m.state AS home_state, county_state AS home_county_state, organization_name
FROM generate_series(DATE '2010-01-01', DATE '2022-04-30', INTERVAL 1 DAY) AS days (day)
JOIN periods ON change_date <= day AND day < until
LEFT JOIN members m ON m.id = member_id
