SELECT
    date_trunc('hour', event_ts) AS hour_start,
    platform_type,
    count(*) AS event_count,
    sum(time_spent_seconds)::BIGINT AS total_seconds,
    sum(scroll_count)::BIGINT AS total_scrolls,
    count(*) FILTER (live_game_flag > 0) AS live_events
FROM raw_user_content_events
LEFT JOIN ${stg_sessions} USING (session_id)
GROUP BY ALL
