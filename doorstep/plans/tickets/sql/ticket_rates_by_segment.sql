WITH happenings AS (
    SELECT 'ticket' AS what, min(updated_at) AS moment,
        max(trim(replace(value, '"', ''), ' '))
            FILTER (is_active AND trim(field_id, ' ') = 'customfield_10095') AS member_id
    FROM issue_field_history
    GROUP BY issue_id
    HAVING bool_or(is_active)
    UNION ALL
    SELECT 'visit', completed_at, member_id FROM visits WHERE state IN ('completed', 'reviewed')
)
SELECT date_trunc('month', moment)::DATE AS month_date, coalesce(c.name, 'unknown') AS segmentation,
    count(*) FILTER (what = 'ticket') AS ticket_count,
    count(*) FILTER (what = 'visit') AS visit_count,
    1000 * ticket_count / nullif(visit_count, 0) AS tickets_per_1000_visits
FROM happenings
LEFT JOIN members m ON m.id = member_id
LEFT JOIN lookups c ON c.kind = 'county' AND c.id = m.county_state
WHERE moment IS NOT NULL
GROUP BY month_date, segmentation
