SELECT coalesce(max(event_ts), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark_ts
FROM raw_user_content_events
