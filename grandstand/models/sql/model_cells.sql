-- Every cell of every staging view and mart, as text.
SELECT 'stg_users' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM ${stg_users})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stg_content' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM ${stg_content})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stg_sessions' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM ${stg_sessions})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stg_user_content_events' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM ${stg_user_content_events})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stg_categories' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM ${stg_categories})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'stg_content_category' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM ${stg_content_category})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'user_dim' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM ${user_dim})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'content_dim' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM ${content_dim})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'content_type_dim' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM ${content_type_dim})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'platform_dim' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM ${platform_dim})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'geo_dim' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM ${geo_dim})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'date_dim' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM ${date_dim})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'category_dim' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM ${category_dim})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'content_category_bridge' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM ${content_category_bridge})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'category_closure_bridge' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM ${category_closure_bridge})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'user_content_interaction_fact' AS table_name, *
FROM (SELECT COLUMNS(*)::VARCHAR FROM ${user_content_interaction_fact})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
