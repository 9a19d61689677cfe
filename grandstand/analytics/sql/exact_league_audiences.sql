SELECT category_id AS league_id, list(DISTINCT user_id) AS users
FROM raw_user_content_events
JOIN ${content_category_rollup} USING (content_id)
WHERE category_level = 'league'
GROUP BY ALL
