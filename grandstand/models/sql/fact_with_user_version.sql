SELECT
    fact.user_id, session_id, content_id, first_event_ts,
    user_sk, country, marketing_channel, fav_sport
FROM ${interactions} AS fact
LEFT JOIN ${profile_versions} AS version
    ON version.user_id = fact.user_id
    AND first_event_ts >= valid_from
    AND first_event_ts < coalesce(valid_to, 'infinity')
