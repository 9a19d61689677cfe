SELECT
    date_trunc('week', event_ts)::DATE AS week_start,
    content_id,
    count(*) AS events,
    (sum(count(*)) OVER (PARTITION BY week_start))::BIGINT AS week_events
FROM raw_user_content_events
GROUP BY week_start, content_id
