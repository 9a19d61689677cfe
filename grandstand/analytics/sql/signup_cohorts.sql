SELECT
    date_trunc('month', signup_ts)::DATE AS signup_month,
    marketing_channel,
    count(DISTINCT user_id) AS cohort_size,
    count(DISTINCT event.user_id) AS active_users,
    coalesce(sum(time_spent_seconds), 0)::BIGINT AS total_seconds,
    active_users / cohort_size AS active_rate
FROM ${stg_users}
LEFT JOIN raw_user_content_events AS event USING (user_id)
GROUP BY signup_month, marketing_channel
