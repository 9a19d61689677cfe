SELECT
    event_ts::DATE AS event_date,
    count(*) AS event_count,
    count(*) FILTER (event_type NOT IN ('open', 'scroll', 'watch', 'complete')) AS unknown_type,
    count(*) FILTER (time_spent_seconds < 0 OR scroll_count < 0) AS negative_measure,
    count(*) FILTER (completion_pct NOT BETWEEN 0 AND 100) AS bad_percentage,
    count(*) FILTER (
        NOT list_has_all([0, 1], [completed_flag, live_game_flag, major_tournament_flag])
    ) AS bad_flag,
    count(*) FILTER (event.user_id <> session.user_id) AS other_user,
    count(*) FILTER (event_ts < session_start_ts) AS before_session,
    count(*) FILTER (event_ts < publish_ts) AS before_publish,
    count(*) FILTER (event_ts < signup_ts) AS before_signup
FROM raw_user_content_events AS event
LEFT JOIN ${stg_sessions} AS session ON session.session_id = event.session_id
LEFT JOIN raw_content AS item ON item.content_id = event.content_id
LEFT JOIN raw_users AS account ON account.user_id = event.user_id
GROUP BY ALL
