WITH valid AS (
    SELECT
        message_id,
        row_number() OVER (PARTITION BY event_id ORDER BY batch_no, message_id) AS attempt
    FROM (SELECT DISTINCT * FROM event_feed WHERE COLUMNS(*) IS NOT NULL)
)
SELECT DISTINCT
    message_id,
    batch_no,
    event_id,
    CASE
        WHEN attempt IS NULL THEN 'invalid'
        WHEN event_id IN (SELECT event_id FROM raw_user_content_events) THEN 'replay'
        WHEN attempt > 1 THEN 'retry'
        ELSE 'accepted'
    END AS outcome
FROM event_feed
LEFT JOIN valid USING (message_id)
