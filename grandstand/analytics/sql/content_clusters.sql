WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM ${shared_sessions} WHERE jaccard >= 0.1),
reach AS (
    SELECT DISTINCT content_id AS origin_id, content_id FROM raw_user_content_events
    UNION
    SELECT origin_id, related_content_id FROM reach JOIN links USING (content_id)
)
SELECT
    content_id,
    min(origin_id) AS cluster_id,
    count(*) OVER (PARTITION BY min(origin_id)) AS cluster_size
FROM reach
GROUP BY content_id
