-- Each visit's latest path, map distance and rating.
SELECT visit_id,
    max(visit_distance) FILTER (kind = 'path') AS path_meters,
    max(commute_miles_one_way) FILTER (kind = 'map_distance') AS commute_miles,
    max(additional_tasks_completed) FILTER (kind = 'rating') AS answers,
    CASE WHEN contains(answers, 'Ride or errand given: NO') THEN false
        WHEN contains(answers, 'Ride or errand given: Y') THEN true END AS ride
FROM (
    FROM visit_records
    QUALIFY row_number() OVER (PARTITION BY visit_id, kind ORDER BY inserted_at DESC, id DESC) = 1
)
GROUP BY visit_id
