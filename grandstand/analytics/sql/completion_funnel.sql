WITH opens AS (
    SELECT *, min(event_ts) FILTER (event_type = 'open') OVER interaction AS open_ts
    FROM raw_user_content_events
    WINDOW interaction AS (PARTITION BY user_id, session_id, content_id)
),
steps AS (
    SELECT
        user_id,
        session_id,
        content_id,
        min(open_ts) AS opened_ts,
        min(event_ts) FILTER (event_type IN ('scroll', 'watch') AND event_ts >= open_ts) AS used_ts,
        max(event_ts) FILTER (event_type = 'complete') AS completed_ts
    FROM opens
    GROUP BY ALL
)
SELECT
    content_type,
    platform_type,
    count(*) AS interactions,
    count(opened_ts) AS opened,
    count(used_ts) AS consumed,
    count(*) FILTER (completed_ts >= used_ts) AS completed
FROM steps
LEFT JOIN ${stg_content} USING (content_id)
LEFT JOIN ${stg_sessions} USING (session_id)
GROUP BY ALL
