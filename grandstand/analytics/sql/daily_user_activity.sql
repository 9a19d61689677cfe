SELECT
    user_id,
    date_id,
    count(DISTINCT session_id) AS session_count,
    count(DISTINCT content_id) AS item_count,
    sum(time_spent_seconds)::BIGINT AS total_seconds,
    count(*) FILTER (completed_flag > 0) AS completions
FROM ${interactions}
GROUP BY ALL
