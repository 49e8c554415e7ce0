-- Every node with its marker phase and its step, measured by plain Vincenty iteration.
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT *,
        lag(lon) OVER track AS lon0, lag(lat) OVER track AS lat0,
        epoch(inserted_at - lag(inserted_at) OVER track) AS seconds,
        max(inserted_at) FILTER (type = 'commute') OVER (PARTITION BY visit_id) AS commute_at,
        max(inserted_at) FILTER (type = 'start') OVER (PARTITION BY visit_id) AS start_at,
        max(inserted_at) FILTER (type = 'complete') OVER (PARTITION BY visit_id) AS complete_at
    FROM visit_path_nodes
    WINDOW track AS (PARTITION BY visit_id ORDER BY inserted_at, id)
), iteration AS (
    SELECT id, 0 AS pass, 1 / 298.257223563::DOUBLE AS f,
        atan((1 - f) * tan(radians(lat0))) AS u1, atan((1 - f) * tan(radians(lat))) AS u2,
        radians(lon - lon0) AS dlon, dlon AS lam, 0::DOUBLE AS length
    FROM nodes
    WHERE lon + lat + lon0 + lat0 IS NOT NULL
    UNION ALL
    SELECT id, pass + 1, f, u1, u2, dlon,
        dlon + (1 - c) * f * sa * (s + c * sin(s) * (cm + c * cos(s) * (2 * cm * cm - 1))),
        6378137 * (1 - f) * a * (s - b * sin(s) * (cm + b / 4 * (
            cos(s) * (2 * cm * cm - 1) - b / 6 * cm * (4 * sin(s) ** 2 - 3) * (4 * cm * cm - 3))))
    FROM (
        SELECT *, 1 - sa * sa AS ca2,
            if(ca2 <= 0, 0, cos(s) - 2 * sin(u1) * sin(u2) / ca2) AS cm,
            f / 16 * ca2 * (4 + f * (4 - 3 * ca2)) AS c,
            ca2 * (1 / (1 - f) ** 2 - 1) AS u,
            1 + u / 16384 * (4096 + u * (-768 + u * (320 - 175 * u))) AS a,
            u / 1024 * (256 + u * (-128 + u * (74 - 47 * u))) AS b
        FROM (
            SELECT *,
                atan2(sqrt((cos(u2) * sin(lam)) ** 2
                        + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam)) ** 2),
                    sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam)) AS s,
                if(s = 0, 0, cos(u1) * cos(u2) * sin(lam) / sin(s)) AS sa
            FROM iteration
            WHERE pass < 12
        )
    )
)
SELECT nodes.*, round(length, 3) AS meters,
    CASE WHEN inserted_at < commute_at THEN 'pre_commute'
        WHEN inserted_at < start_at THEN 'commute'
        WHEN inserted_at <= complete_at THEN 'visit'
        ELSE 'post_visit' END AS phase
FROM nodes
LEFT JOIN (FROM iteration WHERE pass = 12) USING (id)
