SELECT
    user_id,
    signup_ts,
    nullif(COLUMNS(['country', 'marketing_channel', 'fav_sport']), '')
FROM raw_users
