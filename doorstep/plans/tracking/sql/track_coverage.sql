-- uses: steps, done_visits
WITH placed AS (
    SELECT visit_id, phase,
        if(phase = 'commute', commute_at, start_at) AS opens,
        round(epoch(if(phase = 'commute', start_at, complete_at) - opens) / 6) AS total_tenths,
        round(epoch(inserted_at - opens) / 6) AS tenths,
        if(total_tenths = 0, 1, ceil(total_tenths / 50))::BIGINT AS buckets,
        if(tenths = 0, 1, ceil(tenths * buckets / total_tenths))::BIGINT AS bucket
    FROM steps
    SEMI JOIN done_visits USING (visit_id)
    WHERE phase IN ('commute', 'visit')
)
SELECT visit_id, phase, buckets,
    count(*) AS filled_buckets,
    coalesce(count(*) / buckets, 0) AS coverage,
    string_agg(bucket || ': ' || nodes, ', ' ORDER BY bucket) AS buckets_and_nodes_list
FROM (SELECT visit_id, phase, buckets, bucket, count(*) AS nodes FROM placed GROUP BY ALL)
GROUP BY visit_id, phase, buckets
