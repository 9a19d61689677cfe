WITH messages AS (
    SELECT
        *,
        max(event_ts) OVER (ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS mark_ts
    FROM (SELECT DISTINCT * FROM event_feed WHERE event_ts IS NOT NULL)
)
SELECT
    batch_no,
    count(*) AS message_count,
    mark_ts,
    count(*) FILTER (event_ts <= mark_ts) AS behind_mark,
    count(*) FILTER (received_ts > event_ts + INTERVAL 1 HOUR) AS over_1h,
    count(*) FILTER (received_ts > event_ts + INTERVAL 24 HOUR) AS over_24h,
    count(*) FILTER (event_ts > received_ts) AS from_future,
    min(event_ts) AS oldest_event_ts
FROM messages
GROUP BY ALL
