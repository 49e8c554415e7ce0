-- uses: done_visits, steps, last_records
SELECT visit_id, helper_id, scheduled_for,
    if(DATE '2022-04-30' - scheduled_for::DATE < 45,
        TIMESTAMP '2022-04-30 23:00', TIMESTAMP '2022-03-31 23:00') AS updated_at,
    count(steps.id) AS nodes_count,
    max(seconds) AS max_seconds_between_nodes,
    sum(meters) AS total_nodes_distance_meters,
    ride AS transpo_response
FROM done_visits
LEFT JOIN steps USING (visit_id)
LEFT JOIN last_records USING (visit_id)
WHERE scheduled_for::DATE BETWEEN DATE '2022-03-31' - 9999 AND DATE '2022-04-30'
GROUP BY visit_id, helper_id, scheduled_for, ride
