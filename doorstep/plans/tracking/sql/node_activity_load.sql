-- uses: node_activity
FROM node_activity
WHERE visit_id IN (SELECT id FROM visits WHERE scheduled_for::DATE <= DATE '2022-04-30')
