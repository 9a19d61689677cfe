WITH spans AS ${interactions},
moments AS (
    SELECT content_id, instant, count(*) AS active
    FROM (SELECT DISTINCT content_id, first_event_ts AS instant FROM spans)
    JOIN spans USING (content_id)
    WHERE instant BETWEEN first_event_ts AND last_event_ts
    GROUP BY ALL
)
SELECT content_id, interactions, active AS peak_concurrent, instant AS peak_ts
FROM moments
JOIN (SELECT content_id, count(*) AS interactions FROM spans GROUP BY ALL) USING (content_id)
QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY active DESC, instant) = 1
