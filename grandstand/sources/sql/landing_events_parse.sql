SELECT
    record_id,
    delivery_no,
    field[1]::BIGINT AS event_id,
    field[2]::BIGINT AS user_id,
    field[3] AS session_id,
    field[4]::BIGINT AS content_id,
    field[5]::TIMESTAMPTZ AS event_ts,
    field[6] AS event_type,
    field[7]::INTEGER AS time_spent_seconds,
    field[8]::INTEGER AS scroll_count,
    field[9]::INTEGER AS completion_pct,
    field[10]::SMALLINT AS completed_flag,
    field[11]::SMALLINT AS live_game_flag,
    field[12]::SMALLINT AS major_tournament_flag
FROM ${readable_records}
WHERE target_table = 'user_content_events'
