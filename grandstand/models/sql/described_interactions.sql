-- Interactions with all attributes of their session, item and user.
SELECT
    fact.*,
    session.platform_type, session.country, session.state_province, session.city,
    item.content_type, item.author_id, item.publish_ts,
    account.marketing_channel, account.fav_sport, account.signup_ts
FROM ${interactions} AS fact
LEFT JOIN ${stg_sessions} AS session ON session.session_id = fact.session_id
LEFT JOIN ${stg_content} AS item ON item.content_id = fact.content_id
LEFT JOIN ${stg_users} AS account ON account.user_id = fact.user_id
