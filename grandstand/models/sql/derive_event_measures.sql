WITH derived AS (
    SELECT
        *,
        if(event_type IN ('scroll', 'watch'), time_spent_seconds, 0) AS seconds,
        if(event_type = 'scroll', scroll_count, 0) AS scrolls,
        if(event_type IN ('watch', 'complete'), completion_pct, 0) AS progress,
        (event_type = 'complete' OR progress >= 95)::SMALLINT AS completed
    FROM raw_user_content_events
)
SELECT
    event_id,
    nullif(event_type, '') AS event_type,
    seconds AS time_spent_seconds,
    scrolls AS scroll_count,
    progress AS completion_pct,
    completed AS completed_flag,
    [seconds, scrolls, progress, completed]
        <> [time_spent_seconds, scroll_count, completion_pct, completed_flag] AS changed
FROM derived
