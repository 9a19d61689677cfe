WITH active AS (SELECT DISTINCT user_id, event_ts::DATE AS day FROM raw_user_content_events),
days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS activity_date
    FROM active
)
SELECT
    activity_date,
    count(DISTINCT user_id) FILTER (day = activity_date) AS active_1d,
    count(DISTINCT user_id) FILTER (day > activity_date - 7) AS active_7d,
    count(DISTINCT user_id) AS active_28d,
    active_1d / nullif(active_28d, 0) AS stickiness
FROM days
LEFT JOIN active ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
