-- uses: steps, visit_click_times
SELECT id AS node_id, visit_id,
    CASE WHEN inserted_at < commute_started_at THEN 'pre_commute'
        WHEN inserted_at < visit_started_at THEN 'commute'
        WHEN inserted_at < visit_completed_at THEN 'visit'
        ELSE 'post_visit' END AS click_phase,
    phase AS marker_phase,
    click_phase = marker_phase AS phases_agree
FROM steps
JOIN visit_click_times USING (visit_id)
