-- uses: changes
SELECT event_id, b.id AS bonus_id, e.visit_id, helper_id, e.inserted_at AS accepted_at,
    amount_in_cents / 100 AS bonus_amount
FROM changes e
JOIN visit_records b ON kind = 'bonus' AND b.visit_id = e.visit_id
    AND e.inserted_at BETWEEN b.inserted_at AND valid_until
WHERE action = 'accepted'
