SELECT
    content_type,
    if(
        first_event_ts < publish_ts,
        -1,
        (epoch_us(first_event_ts) - epoch_us(publish_ts)) // 86400000000
    )::INTEGER AS age_days,
    count(*) AS interactions,
    sum(time_spent_seconds)::BIGINT AS total_seconds,
    sum(count(*)) OVER (PARTITION BY content_type ORDER BY age_days)
        / sum(count(*)) OVER (PARTITION BY content_type) AS cumulative_share
FROM ${interactions}
JOIN ${stg_content} USING (content_id)
GROUP BY content_type, age_days
