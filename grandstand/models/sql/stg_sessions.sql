SELECT
    nullif(session_id, '') AS session_id,
    user_id,
    session_start_ts,
    session_start_ts::DATE AS session_date,
    nullif(COLUMNS(['platform_type', 'country', 'state_province', 'city']), '')
FROM raw_sessions
