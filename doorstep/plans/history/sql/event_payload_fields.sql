-- uses: changes
SELECT event_id, visit_id, COLUMNS('_(after|before)$') FROM changes
