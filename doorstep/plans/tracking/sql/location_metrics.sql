-- uses: done_visits, last_records, visit_mileage
-- uses: track_coverage, track_node_density, track_step_stats
WITH figures AS (
    SELECT visit_id, phase, COLUMNS('^(avg|max|total)_'), nodes_count,
        sec_p50 AS sec_between_nodes_50pile, sec_p25 AS sec_between_nodes_25pile,
        sec_p75 AS sec_between_nodes_75pile, sec_p10 AS sec_between_nodes_10pile,
        sec_p90 AS sec_between_nodes_90pile
    FROM track_step_stats
), side_by_side AS (
    FROM (SELECT * EXCLUDE (phase) FROM figures WHERE phase = 'all')
    LEFT JOIN (SELECT visit_id, COLUMNS('.*nodes.*') AS '\0_precommute'
        FROM figures WHERE phase = 'pre_commute') USING (visit_id)
    LEFT JOIN (SELECT visit_id, COLUMNS('.*nodes.*') AS '\0_commute'
        FROM figures WHERE phase = 'commute') USING (visit_id)
    LEFT JOIN (SELECT visit_id, COLUMNS('.*nodes.*') AS '\0_visit'
        FROM figures WHERE phase = 'visit') USING (visit_id)
    LEFT JOIN (SELECT visit_id, COLUMNS('.*nodes.*') AS '\0_post_visit'
        FROM figures WHERE phase = 'post_visit') USING (visit_id)
)
SELECT visit_id, helper_id, scheduled_for, associate_type, ride AS transpo_response,
    commute_started_at AS v_commute_started_at, commute_node_at AS commute_node_type_inserted_at,
    started_at AS v_visit_started_at, start_node_at AS start_node_type_inserted_at,
    completed_at AS v_visit_completed_at, complete_node_at AS complete_node_inserted_at,
    observed_duration_mins AS v_observed_duration_mins,
    commute_miles_app_calc, commute_miles_odometer,
    in_visit_miles_app_calc, in_visit_miles_odometer,
    COLUMNS('^(commute|start|complete)_nodes$') AS '\1_node_type_count',
    COLUMNS('^(commute|start|complete)_odometer$') AS '\1_node_type_odometer',
    v.filled_buckets AS in_visit_filled_buckets, v.buckets AS in_visit_buckets,
    v.buckets_and_nodes_list AS in_visit_buckets_and_nodes_list,
    v.coverage AS in_visit_location_coverage,
    c.filled_buckets AS commute_filled_buckets, c.buckets AS commute_buckets,
    c.buckets_and_nodes_list AS commute_buckets_and_nodes_list,
    c.coverage AS commute_location_coverage,
    share_commute_to_complete AS percent_nodes_in_commute_started_to_visit_completed,
    nodes_per_track_mile AS visit_nodes_count_over_sum_miles_between_visit_nodes,
    nodes_per_app_mile AS visit_nodes_count_over_visit_path_table_miles,
    side_by_side.* EXCLUDE (visit_id) REPLACE (coalesce(nodes_count, 0) AS nodes_count)
FROM done_visits
JOIN visit_mileage USING (visit_id)
JOIN track_node_density USING (visit_id)
LEFT JOIN last_records USING (visit_id)
LEFT JOIN (FROM track_coverage WHERE phase = 'visit') v USING (visit_id)
LEFT JOIN (FROM track_coverage WHERE phase = 'commute') c USING (visit_id)
LEFT JOIN side_by_side USING (visit_id)
