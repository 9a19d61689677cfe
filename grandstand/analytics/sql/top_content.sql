SELECT
    content_type AS content_type_id,
    row_number() OVER (
        PARTITION BY content_type ORDER BY sum(time_spent_seconds) DESC, content_id
    )::INTEGER AS type_rank,
    content_id,
    content_title,
    sum(time_spent_seconds)::BIGINT AS total_seconds,
    count(*) AS interactions,
    count(DISTINCT user_id) AS user_count
FROM ${interactions}
JOIN ${stg_content} USING (content_id)
GROUP BY content_type, content_id, content_title
QUALIFY type_rank <= 10
