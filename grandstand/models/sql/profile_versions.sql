WITH states AS (
    SELECT *, signup_ts AS valid_from, NULL::BIGINT AS change_id FROM raw_users
    UNION ALL BY NAME
    SELECT edit.* EXCLUDE (batch_no) RENAME (changed_ts AS valid_from), signup_ts
    FROM user_changes AS edit
    JOIN raw_users USING (user_id)
    WHERE changed_ts >= signup_ts
),
winners AS (
    SELECT
        user_id,
        signup_ts,
        valid_from,
        nullif(COLUMNS(['country', 'marketing_channel', 'fav_sport']), '')
    FROM states
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, valid_from ORDER BY change_id DESC NULLS LAST
    )
),
openings AS (
    SELECT * FROM winners
    QUALIFY [country, marketing_channel, fav_sport] IS DISTINCT FROM
        lag([country, marketing_channel, fav_sport]) OVER (PARTITION BY user_id ORDER BY valid_from)
)
SELECT
    *,
    lead(valid_from) OVER history AS valid_to,
    (row_number() OVER history)::INTEGER AS version_no,
    md5(user_id || '|' || valid_from::VARCHAR) AS user_sk
FROM openings
WINDOW history AS (PARTITION BY user_id ORDER BY valid_from)
