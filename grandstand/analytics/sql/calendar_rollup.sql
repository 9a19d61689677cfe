SELECT
    grain,
    date_trunc(grain, first_event_ts)::DATE AS period_start,
    count(*) AS interactions,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT session_id) AS session_count,
    sum(time_spent_seconds)::BIGINT AS total_seconds,
    sum(scroll_count)::BIGINT AS total_scrolls,
    count(*) FILTER (completed_flag > 0) AS completions,
    completions / interactions AS completion_rate
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM ${interactions})
GROUP BY grain, period_start
