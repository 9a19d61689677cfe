SELECT
    user_id,
    nullif(session_id, '') AS session_id,
    content_id,
    min(event_ts) AS first_event_ts,
    max(event_ts) AS last_event_ts,
    strftime(min(event_ts), '%Y%m%d')::INTEGER AS date_id,
    sum(time_spent_seconds)::BIGINT AS time_spent_seconds,
    sum(scroll_count)::BIGINT AS scroll_count,
    max(completion_pct) AS completion_pct_max,
    max(COLUMNS('_flag$'))
FROM raw_user_content_events
GROUP BY user_id, session_id, content_id
