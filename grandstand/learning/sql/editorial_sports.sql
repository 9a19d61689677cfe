WITH sports AS (
    SELECT content_id, min(reached_id) AS editorial_sport_id
    FROM raw_content_category AS tag
    JOIN ${category_walks} ON origin_id = tag.category_id
    JOIN raw_categories AS reached ON reached.category_id = reached_id
    WHERE source = 'editorial' AND category_level = 'sport'
    GROUP BY content_id
    HAVING count(DISTINCT reached_id) = 1
)
SELECT
    content_id,
    editorial_sport_id,
    publish_ts::DATE >= max(publish_ts::DATE) OVER () - 13 AS held_out
FROM raw_content
LEFT JOIN sports USING (content_id)
