WITH users AS (
    SELECT list(DISTINCT date_trunc('week', event_ts)::DATE) AS weeks
    FROM raw_user_content_events
    GROUP BY user_id
),
lifetimes AS (
    SELECT
        weeks,
        unnest(generate_series(
            list_min(weeks), (SELECT max(list_max(weeks)) FROM users), INTERVAL 7 DAY
        ))::DATE AS week_start
    FROM users
),
states AS (
    SELECT
        week_start,
        week_start = list_min(weeks) AS is_first,
        list_contains(weeks, week_start) AS is_active,
        list_contains(weeks, week_start - 7) AS was_active
    FROM lifetimes
)
SELECT
    week_start,
    count(*) FILTER (is_active) AS active_users,
    count(*) FILTER (is_first) AS new_users,
    count(*) FILTER (is_active AND was_active) AS retained_users,
    count(*) FILTER (is_active AND NOT was_active AND NOT is_first) AS returning_users,
    count(*) FILTER (was_active AND NOT is_active) AS lapsed_users
FROM states
GROUP BY ALL
