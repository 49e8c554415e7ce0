-- Whether each member's business allows a task that needs a vehicle.
SELECT m.id AS member_id, coalesce(bool_or(t.requires_vehicle), false) AS business_allows_driving
FROM members m
LEFT JOIN lookups b ON b.kind = 'business' AND b.id = m.business_id
LEFT JOIN lookups p ON p.kind = 'business_policy' AND p.parent_id = b.id
LEFT JOIN lookups a ON a.kind = 'allowed_task' AND a.parent_id = p.id
LEFT JOIN lookups t ON t.kind = 'task' AND t.id = a.task_id
GROUP BY m.id
