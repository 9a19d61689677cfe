SELECT
    content_id,
    nullif(content_title, '') AS content_title,
    publish_ts,
    nullif(content_type, '') AS content_type_id,
    author_id,
    nullif(content_url, '') AS content_url,
    updated_ts
FROM (
    SELECT * FROM raw_content
    UNION ALL BY NAME
    SELECT * FROM content_updates WHERE content_id IS NOT NULL AND updated_ts IS NOT NULL
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY content_id ORDER BY updated_ts DESC NULLS LAST, update_id DESC
)
