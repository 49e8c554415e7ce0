-- uses: changes
SELECT event_id, visit_id, e.helper_id, valid_from, coalesce(vehicle, 'none') AS vehicle_at_event
FROM changes e
LEFT JOIN helper_snapshots s ON s.helper_id = e.helper_id
    AND inserted_at BETWEEN valid_from AND coalesce(valid_to, TIMESTAMP '2022-05-01')
