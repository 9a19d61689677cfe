SELECT
    date_id,
    content_id,
    count(*) AS interactions,
    count(DISTINCT user_id) AS user_count,
    sum(time_spent_seconds)::BIGINT AS total_seconds,
    count(*) FILTER (completed_flag > 0) AS completions
FROM ${fact_late_event_merge}
GROUP BY ALL
