SELECT
    category_id,
    grain,
    date_trunc(grain, event_ts)::DATE AS period_start,
    count(*) AS event_count,
    count(DISTINCT user_id) AS users
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM raw_user_content_events)
JOIN ${content_category_rollup} USING (content_id)
GROUP BY ALL
