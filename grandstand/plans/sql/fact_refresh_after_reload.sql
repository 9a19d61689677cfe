WITH loads AS (SELECT delivery_no FROM ${raw_snapshot_load} WHERE loaded),
facts AS ${delivered_interactions},
earlier AS (SELECT * FROM facts WHERE delivery_no = (SELECT min(delivery_no) FROM loads)),
later AS (SELECT * FROM facts WHERE delivery_no = (SELECT max(delivery_no) FROM loads))
SELECT
    user_id,
    nullif(session_id, '') AS session_id,
    content_id,
    CASE
        WHEN later.measures IS NULL THEN 'removed'
        WHEN earlier.measures IS NULL THEN 'added'
        WHEN earlier.measures <> later.measures THEN 'changed'
        ELSE 'same'
    END AS change_kind,
    earlier.seconds AS seconds_before,
    later.seconds AS seconds_after
FROM earlier
FULL JOIN later USING (user_id, session_id, content_id)
