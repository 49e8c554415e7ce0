-- The visits that each organization's members received per month, up to a cutoff.
SELECT
    coalesce(nullif(members.organization_name, ''), 'unknown') AS organization_name,
    trunc(date(completed_at), 'month') AS month_date,
    count(*) AS visit_count,
    count_if(is_virtual) AS virtual_visits,
    count(DISTINCT member_id) AS members_served,
    sum(observed_duration_mins) / 60 AS hours,
    sum(visit_distance) / 1609 AS miles
FROM visits
LEFT JOIN members ON members.id = visits.member_id
WHERE visits.state IN ('completed', 'reviewed') AND completed_at < :cutoff
GROUP BY 1, 2
