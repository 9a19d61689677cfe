SELECT
    md5(user_id || '|' || signup_ts::VARCHAR) AS user_sk,
    *,
    signup_ts AS row_active_start_ts,
    '9999-12-31 00:00:00+00' AS row_active_end_ts,
    true AS is_current
FROM ${stg_users}
