WITH moves AS (
    SELECT
        content_id AS from_content_id,
        lead(content_id) OVER (PARTITION BY user_id, session_id ORDER BY first_event_ts, content_id)
            AS to_content_id
    FROM ${interactions}
    WHERE session_id IS NOT NULL
)
SELECT
    *,
    count(*) AS move_count,
    count(*) / sum(count(*)) OVER (PARTITION BY from_content_id) AS move_share
FROM moves
WHERE to_content_id IS NOT NULL
GROUP BY from_content_id, to_content_id
