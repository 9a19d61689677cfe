SELECT * REPLACE (
    nullif(relationship_type, '') AS relationship_type,
    nullif(source, '') AS source
)
FROM raw_content_category
