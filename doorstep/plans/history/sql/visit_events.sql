-- uses: visit_event_union
-- The merged log under the name of the change log, so that the statements after it replay it all.
SELECT [event_id, event_source, coalesce('+' || action, ''), coalesce('+' || account_id, ''),
    coalesce('+' || helper_id, ''), coalesce(inserted_at::TEXT, ''), visit_id] AS id,
    * EXCLUDE (event_id)
FROM visit_event_union
