SELECT
    content_id,
    row_number() OVER (
        PARTITION BY content_id ORDER BY shared_sessions DESC, related_content_id
    )::INTEGER AS related_rank,
    * EXCLUDE (content_id)
FROM ${shared_sessions}
QUALIFY related_rank <= 10
