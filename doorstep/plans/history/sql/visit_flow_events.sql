-- uses: visit_events, helper_flow_owners, event_actors
-- uses: visit_state_timeline, visit_transport_timeline, visit_schedule_ranks
SELECT e.visit_id, event_id[1] AS event_id, flow_rank, helper_id_of_flow, is_partner_handoff_flow,
    helper_id_of_event, action, actor, actor_id, event_source,
    reason_code AS event_reason_code, reason_description AS event_reason_description,
    visit_status_at_event, visit_status_after_event, transpo_at_event, transpo_after_event,
    favorite_helpers_only_at_event, favorite_helpers_only_after_event,
    is_virtual_at_event, is_virtual_after_event, scheduled_for_at_event, scheduled_for_after_event,
    scheduled_rank, hrs_event_to_scheduled_for_at_event,
    event_inserted_at, updated_at AS event_updated_at, event_valid_until,
    coalesce(vehicle, 'none') AS vehicle_at_event, amount_in_cents / 100 AS priority_bonus_at_event
FROM (SELECT id AS event_id, * FROM visit_events) e
JOIN helper_flow_owners USING (event_id)
JOIN event_actors USING (event_id)
JOIN visit_state_timeline USING (event_id)
JOIN visit_transport_timeline USING (event_id)
JOIN visit_schedule_ranks USING (event_id)
LEFT JOIN helper_snapshots s ON s.helper_id = helper_id_of_flow
    AND event_inserted_at BETWEEN valid_from AND coalesce(valid_to, TIMESTAMP '2022-05-01')
LEFT JOIN visit_records b ON kind = 'bonus' AND b.visit_id = e.visit_id
    AND event_inserted_at BETWEEN b.inserted_at AND valid_until
