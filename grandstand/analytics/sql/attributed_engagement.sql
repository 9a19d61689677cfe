WITH items AS (
    SELECT content_id, sum(time_spent_seconds)::DOUBLE AS seconds
    FROM raw_user_content_events
    GROUP BY ALL
),
tags AS (
    SELECT content_id, category_id, greatest(coalesce(attribution_weight, 0), 0)::DOUBLE AS weight
    FROM raw_content_category SEMI JOIN raw_categories USING (category_id)
),
shares AS (
    SELECT
        category_id,
        seconds * if(
            sum(weight) OVER item = 0, 1 / count(*) OVER item, weight / sum(weight) OVER item
        ) AS seconds
    FROM tags JOIN items USING (content_id)
    WINDOW item AS (PARTITION BY content_id)
)
SELECT
    reached_id AS category_id,
    coalesce(sum(seconds) FILTER (depth = 0), 0) AS direct_seconds,
    coalesce(sum(seconds), 0) AS rolled_up_seconds
FROM ${category_walks}
LEFT JOIN shares ON shares.category_id = origin_id
GROUP BY reached_id
UNION ALL
SELECT NULL, coalesce(sum(seconds), 0), coalesce(sum(seconds), 0)
FROM items ANTI JOIN tags USING (content_id)
