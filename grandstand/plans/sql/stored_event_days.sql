WITH events AS (
    SELECT NULL AS batch_no, event_ts, time_spent_seconds FROM raw_user_content_events
    UNION ALL
    SELECT batch_no, event_ts, time_spent_seconds FROM ${accepted_feed_events}
)
SELECT
    event_ts::DATE AS event_date,
    count(DISTINCT [batch_no])::INTEGER AS write_count,
    count(*) AS event_count,
    sum(time_spent_seconds)::BIGINT AS total_seconds,
    max(event_ts) AS last_event_ts
FROM events
GROUP BY event_date
