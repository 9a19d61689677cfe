SELECT
    session.session_id,
    session.user_id,
    count(DISTINCT content_id) AS item_count,
    coalesce(sum(time_spent_seconds), 0)::BIGINT AS total_seconds,
    count(DISTINCT (event.user_id, content_id)) FILTER (completed_flag > 0) AS completions,
    min(event_ts) AS first_event_ts,
    max(event_ts) AS last_event_ts
FROM ${stg_sessions} AS session
LEFT JOIN raw_user_content_events AS event ON event.session_id = session.session_id
GROUP BY ALL
