WITH orphans (table_name, column_name, missing_key) AS (
    SELECT 'stg_sessions', 'user_id', user_id::VARCHAR
    FROM raw_sessions ANTI JOIN raw_users USING (user_id)
    UNION ALL
    SELECT 'stg_user_content_events', 'user_id', user_id::VARCHAR
    FROM raw_user_content_events ANTI JOIN raw_users USING (user_id)
    UNION ALL
    SELECT 'stg_user_content_events', 'session_id', session_id::VARCHAR
    FROM raw_user_content_events ANTI JOIN raw_sessions USING (session_id)
    UNION ALL
    SELECT 'stg_user_content_events', 'content_id', content_id::VARCHAR
    FROM raw_user_content_events ANTI JOIN raw_content USING (content_id)
    UNION ALL
    SELECT 'stg_content_category', 'content_id', content_id::VARCHAR
    FROM raw_content_category ANTI JOIN raw_content USING (content_id)
    UNION ALL
    SELECT 'stg_content_category', 'category_id', category_id::VARCHAR
    FROM raw_content_category ANTI JOIN raw_categories USING (category_id)
)
SELECT *, count(*) AS child_rows FROM orphans WHERE missing_key <> '' GROUP BY ALL
