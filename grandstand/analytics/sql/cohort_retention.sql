WITH active AS (
    SELECT DISTINCT user_id, date_trunc('week', first_event_ts)::DATE AS week FROM ${interactions}
),
members AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY ALL),
chances AS (
    SELECT
        *,
        unnest(range(((SELECT max(week) FROM active) - cohort_week) // 7 + 1))::INTEGER
            AS week_offset
    FROM members
)
SELECT
    cohort_week,
    week_offset,
    count(*) AS cohort_size,
    count(week) AS active_users,
    active_users / cohort_size AS retention_rate
FROM chances
LEFT JOIN active ON active.user_id = chances.user_id AND week = cohort_week + 7 * week_offset
GROUP BY cohort_week, week_offset
