SELECT
    user_id,
    session_id,
    content_id,
    date_id,
    platform_type AS platform_id,
    md5(country || concat('|', state_province, '|', city)) AS geo_id,
    content_type AS content_type_id,
    author_id,
    marketing_channel,
    time_spent_seconds AS total_seconds,
    completed_flag > 0 AS completed
FROM ${described_interactions}
