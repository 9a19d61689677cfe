WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER in_order + INTERVAL 30 MINUTE AS after_pause
    FROM raw_user_content_events
    WINDOW in_order AS (PARTITION BY user_id ORDER BY event_ts)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit
    FROM marked
)
SELECT
    user_id,
    min(event_ts) AS visit_start,
    max(event_ts) AS visit_end,
    count(*) AS event_count,
    sum(time_spent_seconds)::BIGINT AS total_seconds,
    count(*) FILTER (session_id = '') AS blank_session_events
FROM numbered
GROUP BY user_id, visit
