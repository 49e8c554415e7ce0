-- uses: done_visits, account_facts, member_driving
SELECT *, has_licence AND insurance_approved AND business_allows_driving AS compliant
FROM (
    SELECT visit_id, account_id, count(*) AS driving_nodes,
        coalesce(a.has_licence, false) AS has_licence,
        coalesce(a.insurance_approved, false) AS insurance_approved,
        coalesce(m.business_allows_driving, false) AS business_allows_driving
    FROM visit_path_nodes n
    JOIN done_visits USING (visit_id)
    LEFT JOIN account_facts a USING (account_id)
    LEFT JOIN member_driving m USING (member_id)
    WHERE activity_type = 'in_vehicle' AND account_id IS NOT NULL
        AND n.inserted_at BETWEEN started_at AND completed_at
    GROUP BY ALL
    HAVING count(*) >= 3
)
