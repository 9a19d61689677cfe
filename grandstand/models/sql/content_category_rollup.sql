SELECT
    content_id,
    reached.category_id,
    reached.category_level,
    min(depth) AS min_depth,
    count(DISTINCT origin_id) AS tagged_categories
FROM raw_content_category AS tag
JOIN ${category_walks} ON origin_id = tag.category_id
JOIN ${stg_categories} AS reached ON reached.category_id = reached_id
GROUP BY ALL
