-- uses: ticket_field_documents
WITH cleaned AS (
    SELECT issue_id,
        map(map_keys(field_values),
            [trim(replace(s, '"', ''), ' ') FOR s IN map_values(field_values)]) AS v,
        map(map_keys(field_names),
            [trim(replace(s, '"', ''), ' ') FOR s IN map_values(field_names)]) AS n
    FROM ticket_field_documents
)
SELECT issue_id,
    n['customfield_10050'] AS client_name,
    n['customfield_10157'] AS client_member_complaint_name,
    n['customfield_10247'] AS program_name,
    n['customfield_10308'] AS source_referrals,
    n['customfield_10326'] AS send_to_client,
    n['customfield_10333'] AS member_complaint_filed_on_behalf_of,
    try_cast(v['customfield_10062'] AS TIMESTAMPTZ)::TIMESTAMP AS incident_date_time,
    v['customfield_10052'] AS member_id,
    v['customfield_10051'] AS member_name,
    v['customfield_10074'] AS helper_name,
    v['customfield_10244'] AS service_request_id,
    v['customfield_10095'] AS entity_id,
    v['customfield_10160'] AS complaint_resolution,
    v['customfield_10124'] AS member_phone_number,
    v['customfield_10105'] AS member_date_of_birth,
    v['customfield_10104'] AS member_city_state,
    v['customfield_10041'] AS time_to_resolution,
    v['customfield_10042'] AS time_to_first_response,
    v['customfield_10317'] AS visit_id,
    v['customfield_10079'] AS due_date,
    v['customfield_10010'] AS request_type,
    n['customfield_10004'] AS impact,
    v['timeoriginalestimate'] AS original_estimate_seconds,
    v['timespent'] AS time_spent_seconds,
    n['customfield_10334'] AS complaint_warm_transfer,
    n['customfield_10245'] AS visit_type,
    n['customfield_10290'] AS member_visit_type,
    p.name AS priority, m.county, m.state, c.name AS segmentation
FROM cleaned
LEFT JOIN lookups p ON p.kind = 'priority' AND p.id = v['priority']
LEFT JOIN members m ON m.id = v['customfield_10095']
LEFT JOIN lookups c ON c.kind = 'county' AND c.id = m.county_state
