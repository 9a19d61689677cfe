SELECT *, count(*) AS row_count
FROM (
    SELECT 'geo_dim' AS table_name, geo_id AS key_value FROM ${geo_dim}
    UNION ALL
    SELECT 'content_category_bridge', content_id || '|' || category_id FROM raw_content_category
    UNION ALL
    SELECT 'event_feed', event_id::VARCHAR FROM event_feed
)
GROUP BY ALL
HAVING count(key_value) > 1
