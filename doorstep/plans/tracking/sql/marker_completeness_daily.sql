-- uses: done_visits, visit_mileage
SELECT scheduled_for::DATE AS scheduled_date,
    count(*) AS visit_count,
    count(tracked) / visit_count AS share_tracked,
    count(commute_nodes) / visit_count AS share_commute,
    count(start_nodes) / visit_count AS share_start,
    count(complete_nodes) / visit_count AS share_complete,
    count(commute_nodes + start_nodes + complete_nodes) / visit_count AS share_all_markers,
    count(*) FILTER (commute_node_at <= start_node_at AND start_node_at <= complete_node_at)
        / visit_count AS share_in_order
FROM done_visits
JOIN visit_mileage USING (visit_id)
LEFT JOIN (SELECT DISTINCT visit_id, true AS tracked FROM visit_path_nodes) USING (visit_id)
GROUP BY scheduled_date
