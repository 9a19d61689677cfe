-- Every way up from every category, stopping before a category is met again.
WITH RECURSIVE walk AS (
    SELECT category_id AS origin_id, category_id AS reached_id, parent_category_id AS next_id,
        [category_id] AS path
    FROM raw_categories
    UNION ALL
    SELECT origin_id, category_id, parent_category_id, list_prepend(category_id, path)
    FROM walk
    JOIN raw_categories ON category_id = next_id
    WHERE NOT list_contains(path, category_id)
)
SELECT *, (len(path) - 1)::INTEGER AS depth FROM walk
