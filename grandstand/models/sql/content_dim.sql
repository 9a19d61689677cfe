SELECT * RENAME (content_type AS content_type_id) FROM ${stg_content}
