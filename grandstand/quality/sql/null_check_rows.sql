SELECT 'stg_content' AS table_name, 'content_type' AS column_name, content_id::VARCHAR AS row_key
FROM raw_content WHERE content_type = ''
UNION ALL
SELECT 'stg_sessions', 'session_id', session_id
FROM raw_sessions WHERE session_id = ''
UNION ALL
SELECT 'stg_user_content_events', 'session_id', event_id::VARCHAR
FROM raw_user_content_events WHERE session_id = ''
UNION ALL
SELECT 'stg_categories', 'category_level', category_id::VARCHAR
FROM raw_categories WHERE category_level = ''
