WITH rules (table_name, column_name, is_unique, parent) AS (
    VALUES
        ('stg_users', 'user_id', true, NULL),
        ('stg_users', 'signup_ts', false, NULL),
        ('stg_content', 'content_id', true, NULL),
        ('stg_content', 'content_type', false, NULL),
        ('stg_sessions', 'session_id', true, NULL),
        ('stg_sessions', 'user_id', false, 'stg_users'),
        ('stg_user_content_events', 'event_id', true, NULL),
        ('stg_user_content_events', 'user_id', false, 'stg_users'),
        ('stg_user_content_events', 'session_id', false, 'stg_sessions'),
        ('stg_user_content_events', 'content_id', false, 'stg_content'),
        ('stg_categories', 'category_id', true, NULL),
        ('stg_categories', 'category_level', false, NULL),
        ('stg_content_category', 'content_id', false, 'stg_content'),
        ('stg_content_category', 'category_id', false, 'stg_categories'),
        ('user_dim', 'user_sk', true, NULL),
        ('user_dim', 'user_id', false, NULL),
        ('user_dim', 'is_current', false, NULL),
        ('content_dim', 'content_id', true, NULL),
        ('content_dim', 'content_type_id', false, 'content_type_dim'),
        ('content_type_dim', 'content_type_id', true, NULL),
        ('platform_dim', 'platform_id', true, NULL),
        ('geo_dim', 'geo_id', true, NULL),
        ('date_dim', 'date_id', true, NULL),
        ('date_dim', 'date', true, NULL),
        ('category_dim', 'category_id', true, NULL),
        ('category_dim', 'category_level', false, NULL),
        ('content_category_bridge', 'content_id', false, 'content_dim'),
        ('content_category_bridge', 'category_id', false, 'category_dim'),
        ('category_closure_bridge', 'ancestor_category_id', false, 'category_dim'),
        ('category_closure_bridge', 'descendant_category_id', false, 'category_dim'),
        ('user_content_interaction_fact', 'content_session_id', true, NULL),
        ('user_content_interaction_fact', 'user_id', false, 'stg_users'),
        ('user_content_interaction_fact', 'session_id', false, 'stg_sessions'),
        ('user_content_interaction_fact', 'content_id', false, 'stg_content'),
        ('user_content_interaction_fact', 'date_id', false, 'date_dim')
),
cells AS MATERIALIZED (SELECT * FROM ${model_cells} JOIN rules USING (table_name, column_name)),
offences AS (
    SELECT table_name, column_name, 'not_null' AS check_name FROM cells WHERE value IS NULL
    UNION ALL
    SELECT table_name, column_name, 'unique' FROM cells
    GROUP BY table_name, column_name, value
    HAVING count(value) > 1
    UNION ALL
    SELECT table_name, column_name, 'relationships'
    FROM cells AS child
    ANTI JOIN cells AS owner
        ON owner.table_name = child.parent
        AND owner.column_name = regexp_replace(child.column_name, '^(ancestor|descendant)_', '')
        AND owner.value = child.value
    WHERE child.value IS NOT NULL
),
checks AS (
    SELECT table_name, column_name, 'not_null' AS check_name FROM rules
    UNION ALL
    SELECT table_name, column_name, 'unique' FROM rules WHERE is_unique
    UNION ALL
    SELECT table_name, column_name, 'relationships' FROM rules WHERE parent IS NOT NULL
)
SELECT checks.*, count(offences.check_name) AS failures, count(offences.check_name) = 0 AS passed
FROM checks
LEFT JOIN offences USING (table_name, column_name, check_name)
GROUP BY ALL
