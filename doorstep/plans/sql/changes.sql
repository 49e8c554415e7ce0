-- Distinct visit events, numbered within their visit, with their payload fields.
SELECT id AS event_id, visit_id, account_id, helper_id, action, inserted_at,
    row_number() OVER (PARTITION BY visit_id ORDER BY inserted_at, id) AS n,
    a ->> 'helper_id' AS helper_id_after,
    b ->> 'helper_id' AS helper_id_before,
    a ->> 'visit_partner_id' AS visit_partner_id_after,
    MAP {'true': true, 'false': false}[a ->> 'is_virtual'] AS is_virtual_after,
    a ->> 'state' AS state_after,
    MAP {'true': true, 'false': false}[a ->> 'favorite_helpers_only']
        AS favorite_helpers_only_after,
    try_cast(a ->> 'scheduled_for' AS TIMESTAMPTZ)::TIMESTAMP AS scheduled_for_after,
    a ->> 'required_vehicle_type' AS required_vehicle_type_after,
    b ->> 'required_vehicle_type' AS required_vehicle_type_before
FROM (
    SELECT DISTINCT *,
        if(action = 'flagged', NULL, try_cast(data_after_change AS JSON)) AS a,
        if(action = 'flagged', NULL, try_cast(data_before_change AS JSON)) AS b
    FROM visit_events
)
