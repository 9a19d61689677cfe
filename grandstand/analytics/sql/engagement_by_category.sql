SELECT
    category_id,
    category_name,
    category.category_level,
    count(*) AS interactions,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT session_id) AS session_count,
    sum(time_spent_seconds)::BIGINT AS total_seconds,
    sum(scroll_count)::BIGINT AS total_scrolls,
    count(*) FILTER (completed_flag > 0) AS completions,
    completions / interactions AS completion_rate,
    row_number() OVER (
        PARTITION BY category.category_level ORDER BY total_seconds DESC, category_id
    )::INTEGER AS level_rank
FROM ${interactions}
JOIN ${content_category_rollup} USING (content_id)
JOIN ${stg_categories} AS category USING (category_id)
GROUP BY category_id, category_name, category.category_level
