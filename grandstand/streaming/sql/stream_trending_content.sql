SELECT
    time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(minutes_back) AS window_start,
    row_number() OVER (
        PARTITION BY window_start ORDER BY sum(time_spent_seconds) DESC, content_id
    )::INTEGER AS window_rank,
    content_id,
    sum(time_spent_seconds)::BIGINT AS total_seconds,
    count(*) AS event_count
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM raw_user_content_events)
GROUP BY window_start, content_id
QUALIFY window_rank <= 5
