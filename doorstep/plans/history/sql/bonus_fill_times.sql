WITH fills AS (
    SELECT visit_id, min(inserted_at) AS filled
    FROM visit_events
    WHERE action = 'accepted'
    GROUP BY ALL
), waits AS (
    SELECT v.id, state, epoch(filled - v.inserted_at) / 3600 AS wait,
        coalesce(max(amount_in_cents), 0) AS bonus_cents
    FROM visits v
    JOIN fills ON fills.visit_id = v.id
    LEFT JOIN visit_records b ON kind = 'bonus' AND b.visit_id = v.id
        AND filled BETWEEN b.inserted_at AND valid_until
    GROUP BY ALL
)
SELECT bonus_cents, count(*) AS visit_count, avg(wait) AS mean_wait_hours,
    quantile_cont(wait, 0.5) AS median_wait_hours,
    count(*) FILTER (state IN ('completed', 'reviewed')) / count(*) AS completed_share
FROM waits
GROUP BY ALL
