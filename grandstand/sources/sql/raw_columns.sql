-- The columns of the raw tables in file order.
WITH layouts (target_table, has_key, layout) AS (
    VALUES
        ('users', true, [
            'user_id bigint', 'signup_ts instant', 'country text', 'marketing_channel text',
            'fav_sport text'
        ]),
        ('content', true, [
            'content_id bigint', 'content_title text', 'publish_ts instant', 'content_type text',
            'author_id bigint', 'content_url text'
        ]),
        ('sessions', true, [
            'session_id text', 'user_id bigint', 'session_start_ts instant', 'platform_type text',
            'country text', 'state_province text', 'city text'
        ]),
        ('user_content_events', true, [
            'event_id bigint', 'user_id bigint', 'session_id text', 'content_id bigint',
            'event_ts instant', 'event_type text', 'time_spent_seconds int', 'scroll_count int',
            'completion_pct int', 'completed_flag smallint', 'live_game_flag smallint',
            'major_tournament_flag smallint'
        ]),
        ('categories', true, [
            'category_id bigint', 'category_name text', 'category_level text',
            'parent_category_id bigint optional', 'category_desc text optional'
        ]),
        ('content_category', false, [
            'content_id bigint', 'category_id bigint', 'relationship_type text', 'source text',
            'confidence_score score optional', 'attribution_weight weight optional'
        ])
)
SELECT
    target_table,
    len(layout) AS field_count,
    position,
    split_part(layout[position], ' ', 1) AS column_name,
    split_part(layout[position], ' ', 2) AS kind,
    layout[position] NOT LIKE '% optional' AS is_required,
    has_key AND position = 1 AS is_key
FROM (SELECT *, generate_subscripts(layout, 1) AS position FROM layouts)
