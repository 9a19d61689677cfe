SELECT
    opening.event_id AS open_event_id,
    completion.event_id AS complete_event_id,
    user_id,
    content_id,
    (epoch_us(completion.event_ts) - epoch_us(opening.event_ts)) / 1e6 AS elapsed_seconds
FROM raw_user_content_events AS opening
JOIN raw_user_content_events AS completion USING (user_id, session_id, content_id)
WHERE opening.event_type = 'open'
    AND completion.event_type = 'complete'
    AND session_id <> ''
    AND elapsed_seconds BETWEEN 0 AND 1800
