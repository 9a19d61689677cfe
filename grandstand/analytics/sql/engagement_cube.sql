SELECT
    grouping(platform_type, country, content_type, marketing_channel)::INTEGER AS rollup_mask,
    platform_type,
    country,
    content_type,
    marketing_channel,
    count(*) AS interactions,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT session_id) AS session_count,
    sum(time_spent_seconds)::BIGINT AS total_seconds,
    sum(scroll_count)::BIGINT AS total_scrolls,
    count(*) FILTER (completed_flag > 0) AS completions,
    completions / interactions AS completion_rate
FROM ${described_interactions}
GROUP BY CUBE (platform_type, country, content_type, marketing_channel)
HAVING count(*) > 0
