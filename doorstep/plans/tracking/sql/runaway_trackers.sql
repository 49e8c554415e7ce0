SELECT date_trunc('week', inserted_at)::DATE AS week_date, visit_id,
    (sum(count(*)) OVER (PARTITION BY week_date))::BIGINT AS week_nodes, count(*) AS estimated_nodes
FROM visit_path_nodes
GROUP BY week_date, visit_id
QUALIFY estimated_nodes * 50 >= week_nodes
