SELECT * REPLACE (
    nullif(content_title, '') AS content_title,
    nullif(content_type, '') AS content_type,
    nullif(content_url, '') AS content_url
)
FROM raw_content
