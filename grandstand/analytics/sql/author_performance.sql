WITH items AS (
    SELECT
        author_id,
        content_id,
        count(event_id) AS events,
        coalesce(sum(time_spent_seconds), 0)::BIGINT AS seconds,
        list(DISTINCT user_id) AS users
    FROM raw_content
    LEFT JOIN raw_user_content_events USING (content_id)
    GROUP BY ALL
)
SELECT
    author_id,
    count(*) AS item_count,
    count(*) FILTER (events > 0) AS viewed_items,
    list_unique(flatten(list(users)))::BIGINT AS user_count,
    sum(seconds)::BIGINT AS total_seconds,
    median(seconds)::DOUBLE AS median_item_seconds,
    first(content_id ORDER BY seconds DESC, content_id) AS best_content_id
FROM items
GROUP BY ALL
