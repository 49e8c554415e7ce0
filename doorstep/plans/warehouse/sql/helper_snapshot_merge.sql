WITH now AS (
    SELECT helper_id, last(vehicle ORDER BY id) AS vehicle
    FROM accounts
    WHERE helper_id IS NOT NULL
    GROUP BY helper_id
), closed AS (
    SELECT s.helper_id, s.vehicle, valid_from,
        if(valid_to IS NULL AND now.helper_id IS NOT NULL AND s.vehicle IS DISTINCT FROM now.vehicle,
            TIMESTAMP '2022-05-01', valid_to) AS valid_to
    FROM helper_snapshots s
    LEFT JOIN now ON now.helper_id = s.helper_id
)
FROM closed
UNION
SELECT helper_id, vehicle, TIMESTAMP '2022-05-01', NULL
FROM now
WHERE helper_id NOT IN (SELECT helper_id FROM closed WHERE valid_to IS NULL)
