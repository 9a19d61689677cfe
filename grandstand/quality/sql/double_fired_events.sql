SELECT
    event_id,
    min(event_id) OVER (
        PARTITION BY
            user_id, session_id, content_id, event_ts, event_type, time_spent_seconds,
            scroll_count, completion_pct, completed_flag, live_game_flag, major_tournament_flag
    ) AS original_event_id,
    time_spent_seconds,
    scroll_count
FROM raw_user_content_events
QUALIFY event_id > original_event_id
