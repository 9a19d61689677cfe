WITH versions AS ${profile_versions}
SELECT
    past.fav_sport AS fav_sport_then,
    present.fav_sport AS fav_sport_now,
    count(*) AS interactions,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT session_id) AS session_count,
    sum(time_spent_seconds)::BIGINT AS total_seconds,
    sum(scroll_count)::BIGINT AS total_scrolls,
    count(*) FILTER (completed_flag > 0) AS completions,
    completions / interactions AS completion_rate
FROM ${interactions}
JOIN versions AS past USING (user_id)
JOIN versions AS present USING (user_id)
WHERE present.valid_to IS NULL
    AND first_event_ts >= past.valid_from
    AND first_event_ts < coalesce(past.valid_to, 'infinity')
GROUP BY fav_sport_then, fav_sport_now
