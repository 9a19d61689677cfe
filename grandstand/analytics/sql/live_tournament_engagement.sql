SELECT
    category_id AS sport_id,
    live_game_flag > 0 AS is_live,
    major_tournament_flag > 0 AS is_major,
    count(*) AS interactions,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT session_id) AS session_count,
    sum(time_spent_seconds)::BIGINT AS total_seconds,
    sum(scroll_count)::BIGINT AS total_scrolls,
    count(*) FILTER (completed_flag > 0) AS completions,
    completions / interactions AS completion_rate
FROM ${interactions}
LEFT JOIN (SELECT * FROM ${content_category_rollup} WHERE category_level = 'sport')
    USING (content_id)
GROUP BY sport_id, is_live, is_major
