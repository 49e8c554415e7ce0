-- uses: steps, done_visits, account_facts, last_records, member_driving
WITH totals AS (
    SELECT visit_id, helper_id, activity_type, phase AS part_of_visit,
        count(*) AS node_count, sum(seconds) AS seconds, sum(meters) AS meters,
        min(inserted_at) AS first_node_inserted_at, max(inserted_at) AS last_node_inserted_at
    FROM steps
    LEFT JOIN account_facts USING (account_id)
    GROUP BY ALL
), helpers AS (
    FROM account_facts QUALIFY account_id = max(account_id) OVER (PARTITION BY helper_id)
), tasks AS (
    SELECT visit_id, count(*) FILTER (requires_vehicle) AS tasks_requiring_vehicle
    FROM visit_records r
    LEFT JOIN lookups t ON t.kind = 'task' AND t.id = r.task_id
    WHERE r.kind = 'task'
    GROUP BY visit_id
)
SELECT visit_id, totals.helper_id, activity_type, part_of_visit, member_id, node_count, seconds,
    meters, first_node_inserted_at, last_node_inserted_at, visit_distance, vehicle,
    insurance_approved, if(has_licence, 'Has DL', NULL) AS dl_number, tasks_requiring_vehicle,
    business_allows_driving,
    coalesce(contains(answers, 'Ride or errand given: Y'), false) AS transpo_provided
FROM totals
JOIN done_visits USING (visit_id)
LEFT JOIN helpers ON helpers.helper_id = totals.helper_id
LEFT JOIN tasks USING (visit_id)
LEFT JOIN member_driving USING (member_id)
LEFT JOIN last_records USING (visit_id)
