SELECT
    user_sk,
    user_id,
    signup_ts,
    country,
    marketing_channel,
    fav_sport,
    valid_from AS row_active_start_ts,
    coalesce(valid_to::VARCHAR, '9999-12-31 00:00:00+00') AS row_active_end_ts,
    valid_to IS NULL AS is_current
FROM ${profile_versions}
