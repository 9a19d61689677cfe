SELECT min(instant)::DATE AS min_date, max(instant)::DATE AS max_date
FROM (
    SELECT event_ts AS instant FROM raw_user_content_events
    UNION ALL
    SELECT session_start_ts FROM raw_sessions
)
