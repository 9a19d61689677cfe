SELECT
    ['city', 'state', 'country', 'total'][1 + bit_count(grouping(country, state_province, city))]
        AS geo_level,
    country,
    state_province,
    city,
    count(*) AS interactions,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT session_id) AS session_count,
    sum(time_spent_seconds)::BIGINT AS total_seconds,
    sum(scroll_count)::BIGINT AS total_scrolls,
    count(*) FILTER (completed_flag > 0) AS completions,
    completions / interactions AS completion_rate
FROM ${interactions}
LEFT JOIN (SELECT * EXCLUDE (user_id) FROM ${stg_sessions} WHERE country IS NOT NULL)
    USING (session_id)
GROUP BY ROLLUP (country, state_province, city)
HAVING count(*) > 0
