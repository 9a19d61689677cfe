SELECT
    content_session_id,
    if(kept.user_id IS NULL, 'missing', 'different') AS drift_kind,
    whole.date_id AS full_date_id,
    kept.date_id AS incremental_date_id,
    whole.time_spent_seconds AS full_seconds,
    kept.time_spent_seconds AS incremental_seconds
FROM (${fact_late_event_merge} EXCEPT ${fact_incremental_merge}) AS whole
LEFT JOIN ${fact_incremental_merge} AS kept USING (content_session_id)
WHERE content_session_id IS NOT NULL
