SELECT
    batch_no,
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
FROM (SELECT * FROM event_feed WHERE COLUMNS(*) IS NOT NULL)
WHERE event_id NOT IN (SELECT event_id FROM raw_user_content_events)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_no, message_id) = 1
