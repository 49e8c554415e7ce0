-- Completed in-person visits.
SELECT id AS visit_id, * EXCLUDE (id)
FROM visits
WHERE state IN ('completed', 'reviewed') AND NOT is_virtual
