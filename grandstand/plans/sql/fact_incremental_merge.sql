WITH feed AS ${accepted_feed_events},
batch_ends AS (SELECT batch_no, max(event_ts) AS end_ts FROM feed GROUP BY ALL),
merged AS (
    SELECT * FROM feed
    WHERE event_ts > ${high_water_mark}
        AND NOT EXISTS (
            SELECT 1 FROM batch_ends WHERE batch_no < feed.batch_no AND end_ts >= feed.event_ts
        )
)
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
FROM (${stg_user_content_events} UNION ALL BY NAME SELECT * FROM merged)
GROUP BY user_id, session_id, content_id, batch_no
QUALIFY session_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY user_id, session_id, content_id ORDER BY batch_no DESC NULLS LAST
)
