-- Every two items with at least two sessions in common, in both orders.
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY content_id) AS sessions
    FROM (SELECT DISTINCT session_id, content_id FROM raw_user_content_events)
    WHERE session_id <> ''
)
SELECT
    item.content_id,
    partner.content_id AS related_content_id,
    count(*) AS shared_sessions,
    count(*) / (item.sessions + partner.sessions - count(*)) AS jaccard
FROM contents AS item
JOIN contents AS partner USING (session_id)
WHERE item.content_id <> partner.content_id
GROUP BY item.content_id, partner.content_id, item.sessions, partner.sessions
HAVING count(*) >= 2
