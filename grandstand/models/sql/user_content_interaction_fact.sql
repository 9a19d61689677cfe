SELECT
    md5(user_id || '|' || session_id || '|' || content_id) AS content_session_id,
    user_id,
    session_id,
    content_id,
    min(event_ts) AS first_event_ts,
    max(event_ts) AS last_event_ts,
    last_event_ts AS max_event_ts,
    strftime(first_event_ts, '%Y%m%d')::INTEGER AS date_id,
    sum(time_spent_seconds)::INTEGER AS time_spent_seconds,
    sum(scroll_count)::INTEGER AS scroll_count,
    max(completion_pct) AS completion_pct_max,
    max(COLUMNS('_flag$'))
FROM ${stg_user_content_events}
GROUP BY user_id, session_id, content_id
