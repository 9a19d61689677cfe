WITH by_fans AS (
    SELECT *, count(*) OVER (PARTITION BY fav_sport) AS all_interactions
    FROM ${interactions}
    JOIN ${stg_users} USING (user_id)
)
SELECT
    fav_sport,
    category_id AS sport_id,
    count(*) AS interactions,
    count(DISTINCT user_id) AS user_count,
    sum(time_spent_seconds)::BIGINT AS total_seconds,
    count(*) / all_interactions AS interaction_share,
    coalesce(fav_sport = category_name, false) AS is_favourite
FROM by_fans
JOIN ${content_category_rollup} USING (content_id)
JOIN raw_categories AS sport USING (category_id)
WHERE sport.category_level = 'sport'
GROUP BY fav_sport, category_id, category_name, all_interactions
