-- uses: changes
SELECT event_id, b.id AS bonus_id, e.visit_id, amount_in_cents / 100 AS priority_bonus_at_event
FROM changes e
LEFT JOIN visit_records b ON kind = 'bonus' AND b.visit_id = e.visit_id
    AND e.inserted_at BETWEEN b.inserted_at AND valid_until
