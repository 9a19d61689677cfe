-- The interactions of every delivery that loads.
SELECT
    delivery_no,
    user_id,
    session_id,
    content_id,
    sum(time_spent_seconds)::INTEGER AS seconds,
    (
        min(event_ts), max(event_ts), sum(time_spent_seconds), sum(scroll_count),
        max(completion_pct), max(completed_flag), max(live_game_flag), max(major_tournament_flag)
    )::VARCHAR AS measures
FROM ${landing_events_parse}
WHERE delivery_no IN (SELECT delivery_no FROM ${raw_snapshot_load} WHERE loaded)
GROUP BY ALL
