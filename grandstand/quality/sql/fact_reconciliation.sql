WITH events AS (
    SELECT
        event_ts::DATE AS happened,
        min(event_ts::DATE) OVER (PARTITION BY user_id, session_id, content_id) AS booked,
        time_spent_seconds AS seconds
    FROM raw_user_content_events
),
by_events AS (
    SELECT happened AS day, sum(seconds) AS total, sum(seconds) FILTER (booked < happened) AS moved
    FROM events GROUP BY ALL
),
by_fact AS (
    SELECT booked AS day, sum(seconds) AS total, sum(seconds) FILTER (booked < happened) AS moved
    FROM events GROUP BY ALL
)
SELECT
    strftime(day, '%Y%m%d')::INTEGER AS date_id,
    by_events.total::BIGINT AS event_seconds,
    coalesce(by_fact.total, 0)::BIGINT AS fact_seconds,
    coalesce(by_events.moved, 0)::BIGINT AS carried_in,
    coalesce(by_fact.moved, 0)::BIGINT AS carried_out
FROM by_events
LEFT JOIN by_fact USING (day)
