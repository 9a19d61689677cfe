SELECT
    event_id,
    user_id,
    nullif(session_id, '') AS session_id,
    content_id,
    event_ts,
    event_ts::DATE AS event_date,
    nullif(event_type, '') AS event_type,
    time_spent_seconds,
    scroll_count,
    completion_pct,
    COLUMNS('_flag$')
FROM raw_user_content_events
