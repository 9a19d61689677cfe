WITH cells AS MATERIALIZED (
    SELECT 'users' AS target_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_users)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'content' AS target_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_content)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'sessions' AS target_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_sessions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'user_content_events' AS target_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_user_content_events)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'categories' AS target_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_categories)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'content_category' AS target_table, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_content_category)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
occurrences AS (SELECT *, count(*) AS times FROM cells GROUP BY ALL),
counted AS (
    SELECT
        target_table AS table_name,
        column_name,
        coalesce(sum(times) FILTER (value IS NULL), 0)::BIGINT AS not_null,
        if(any_value(is_key), count(value) FILTER (times > 1), NULL) AS "unique"
    FROM ${raw_columns}
    LEFT JOIN occurrences USING (target_table, column_name)
    WHERE is_required
    GROUP BY target_table, column_name
)
SELECT *, failures = 0 AS passed
FROM counted UNPIVOT (failures FOR check_name IN (not_null, "unique"))
