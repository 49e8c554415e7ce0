SELECT if(organization_name <> '', organization_name, 'unknown') AS organization_name,
    date_trunc('month', completed_at)::DATE AS month_date, count(*) AS visit_count,
    count(*) FILTER (is_virtual) AS virtual_visits, count(DISTINCT member_id) AS members_served,
    sum(observed_duration_mins / 60) AS hours, sum(visit_distance / 1609) AS miles
FROM visits v LEFT JOIN members m ON m.id = v.member_id
WHERE v.state IN ('completed', 'reviewed') AND completed_at < TIMESTAMP '2022-05-01'
GROUP BY 1, 2
