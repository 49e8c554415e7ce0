-- uses: changes, event_actors
WITH named AS (
    SELECT changes.*,
        actor = 'other' AND NOT EXISTS (FROM lookups WHERE kind = 'bot' AND id = account_id)
            AS outsider,
        CASE WHEN helper_id_after IS NOT NULL THEN {'id': helper_id_after, 'partner': false}
            WHEN action = 'partner_handoff' AND visit_partner_id_after IS NOT NULL
            THEN {'id': visit_partner_id_after, 'partner': true} END AS party
    FROM changes
    JOIN event_actors USING (event_id)
), carried AS (
    SELECT *, last_value(party IGNORE NULLS) OVER w AS holder,
        lag(party IGNORE NULLS) OVER w AS prior_holder,
        lag(state_after IGNORE NULLS) OVER w = 'pending' AS was_pending
    FROM named
    WINDOW w AS (PARTITION BY visit_id ORDER BY n)
), ranked AS (
    SELECT *,
        count(*) FILTER (holder IS DISTINCT FROM prior_holder
            OR was_pending AND state_after = 'accepted') OVER (PARTITION BY visit_id ORDER BY n)
        + if(action IN ('rescheduled', 'visit_reschedule_ivr') AND was_pending AND outsider, 1, 0)
            AS flow_rank
    FROM carried
), owned AS (
    SELECT *, coalesce(holder, lead(holder IGNORE NULLS) OVER flow) AS flow_owner,
        last_value(coalesce(helper_id_after, helper_id_before) IGNORE NULLS) OVER flow AS helper
    FROM ranked
    WINDOW flow AS (PARTITION BY visit_id, flow_rank ORDER BY n)
)
SELECT event_id, visit_id, flow_rank,
    if(flow_owner.partner, NULL, flow_owner.id) AS helper_id_of_flow,
    flow_owner.partner AS is_partner_handoff_flow,
    if(flow_owner.partner OR action = 'partner_handoff', NULL, helper) AS helper_id_of_event
FROM owned
