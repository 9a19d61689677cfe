WITH days AS (
    SELECT user_id, event_ts::DATE AS day, sum(time_spent_seconds) AS seconds
    FROM raw_user_content_events
    GROUP BY ALL
),
streak_starts AS (
    SELECT user_id, day AS start FROM days
    QUALIFY lag(day) OVER (PARTITION BY user_id ORDER BY day) IS DISTINCT FROM day - 1
),
habits AS (
    SELECT
        days.user_id,
        count(*) AS active_days,
        max(day - start + 1) AS longest_streak,
        sum(seconds) AS total_seconds,
        max(day) AS last_day
    FROM days
    ASOF JOIN streak_starts ON streak_starts.user_id = days.user_id AND day >= start
    GROUP BY ALL
),
platforms AS (
    SELECT event.user_id, platform_type AS main_platform
    FROM raw_user_content_events AS event
    JOIN ${stg_sessions} USING (session_id)
    WHERE platform_type IS NOT NULL
    GROUP BY event.user_id, platform_type
    QUALIFY row_number() OVER (PARTITION BY event.user_id ORDER BY count(*) DESC, platform_type) = 1
)
SELECT
    user_id,
    coalesce(active_days, 0)::INTEGER AS active_days,
    coalesce(longest_streak, 0)::INTEGER AS longest_streak,
    coalesce(total_seconds, 0)::BIGINT AS total_seconds,
    ((SELECT max(day) FROM days) - last_day)::INTEGER AS days_since_last,
    main_platform
FROM raw_users
LEFT JOIN habits USING (user_id)
LEFT JOIN platforms USING (user_id)
