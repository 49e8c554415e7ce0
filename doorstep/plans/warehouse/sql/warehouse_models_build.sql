SELECT 'date_dimension' AS model, 'view' AS materialization, 10000::BIGINT AS control_count
UNION ALL
SELECT 'member_status_daily', 'table', coalesce(sum(greatest(0, DATE '2022-05-01' - day)), 0)::BIGINT
FROM (
    SELECT greatest(min(inserted_at)::DATE, DATE '2010-01-01') AS day
    FROM member_status_log
    GROUP BY member_id
)
UNION ALL
SELECT 'pair_connection_metrics', 'view', count(*) FILTER (list_count(favorite_helpers) > 0)
FROM members
UNION ALL
SELECT 'tickets_wide', 'table', count(DISTINCT issue_id) FROM issue_field_history WHERE is_active
UNION ALL
SELECT 'visit_flow_events', 'table', count(DISTINCT id)
FROM visit_events
WHERE visit_id IN (SELECT id FROM visits WHERE inserted_at > TIMESTAMP '2022-02-01')
