SELECT
    content_type AS content_type_id,
    count(*) AS interactions,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT session_id) AS session_count,
    sum(time_spent_seconds)::BIGINT AS total_seconds,
    sum(scroll_count)::BIGINT AS total_scrolls,
    count(*) FILTER (completed_flag > 0) AS completions,
    completions / interactions AS completion_rate,
    avg(completion_pct_max) AS mean_completion_pct
FROM ${described_interactions}
GROUP BY content_type
